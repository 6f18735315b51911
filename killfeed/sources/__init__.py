"""Sources and sinks: stored tables, comma text, Ctrl-A text and result tables."""

from killfeed.sources.results import (ResultStore, append_result, export_result, read_jdbc,
                                      read_result, replace_result, write_jdbc)
from killfeed.sources.tables import read_table
from killfeed.sources.text import (read_deaths, read_placements, read_players, write_comma_text,
                                   write_placements)

__all__ = [
    "ResultStore", "append_result", "export_result", "read_jdbc", "read_result",
    "replace_result", "write_jdbc", "read_table", "read_deaths", "read_placements",
    "read_players", "write_comma_text", "write_placements",
]
