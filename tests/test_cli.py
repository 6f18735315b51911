"""The command line and its job catalog."""

from killfeed.__main__ import main


def test_list_prints_job_names(capsys):
    assert main(["--list"]) == 0
    assert "weapon_profile" in capsys.readouterr().out.split()
