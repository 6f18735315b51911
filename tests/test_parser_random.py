"""The landing-line parser against a plain-Python statement of its rules, on random lines.

Every line here is generated for the test.
"""

import math
import random
import re

from killfeed.schemas import DEATHS
from killfeed.sources.landing import classify_lines

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
KINDS = ["s" if f.dataType.simpleString() == "string" else
         "i" if f.dataType.simpleString() == "int" else "d" for f in DEATHS.fields]

PIECES = ["", "0", "3", "3.0", "3.5", "-0", "+7", "3.", ".5", "1e3", "1e999", "2147483647",
          "2147483648", "-2147483648.0", "NaN", "Infinity", "abc", "12a", "--", " 3", "3 ",
          "M416", "#unknown", "ERANGEL", "x;y", "1.5e-2", "00012", "-.0"]


def expected_parse(line: str):
    """(status, typed values) following the documented rules."""
    text = line[:-1] if line.endswith("\r") else line
    if text == "":
        return "empty", None
    fields = text.split(",")
    if fields[0] == DEATHS.fields[0].name:
        return "header", None
    if len(fields) != len(KINDS):
        return "bad", None
    values = []
    for raw, kind in zip(fields, KINDS):
        if raw == "":
            values.append(None)
            continue
        if kind == "s":
            values.append(raw)
            continue
        if not NUMBER.fullmatch(raw):
            return "bad", None
        number = float(raw)
        if kind == "i":
            if not (math.isfinite(number) and number == math.floor(number)
                    and abs(number) <= 2147483647):
                return "bad", None
            values.append(int(number))
        else:
            if not math.isfinite(number):
                return "bad", None
            values.append(number)
    return "good", tuple(values)


VALID = {"s": ["", "M416", "#unknown", " padded ", "a b"],
         "i": ["", "0", "3", "3.0", "-0", "+7", "1e3", "2147483647", "-2147483648.0", "00012"],
         "d": ["", "0", "3.5", "3.", ".5", "1e3", "1.5e-2", "-.0", "816000.0"]}


def random_line(rng: random.Random) -> str:
    width = rng.choice([len(KINDS)] * 6 + [1, 11, 13])
    if width == len(KINDS) and rng.random() < 0.5:
        fields = [rng.choice(VALID[kind]) for kind in KINDS]
        if rng.random() < 0.3:
            fields[rng.randrange(width)] = rng.choice(PIECES)
    else:
        fields = [rng.choice(PIECES) for _ in range(width)]
    line = ",".join(fields)
    roll = rng.random()
    if roll < 0.05:
        line = DEATHS.fields[0].name + line[line.find(","):] if "," in line else line
    elif roll < 0.1:
        line = ""
    if rng.random() < 0.1:
        line += "\r"
    return line


def test_parser_matches_the_rules(spark):
    rng = random.Random(20180101)
    lines = [random_line(rng) for _ in range(3000)]
    df = spark.createDataFrame([("f", i + 1, s) for i, s in enumerate(lines)],
                               "file_name string, line_no int, line string")
    names = [f.name for f in DEATHS.fields]
    got = {r["line_no"]: r for r in classify_lines(df, "deaths").collect()}
    statuses = set()
    for i, line in enumerate(lines):
        status, values = expected_parse(line)
        row = got[i + 1]
        statuses.add(status)
        assert row["status"] == status, (line, row["status"], status)
        if status == "good":
            assert tuple(row[n] for n in names) == values, line
    assert statuses == {"good", "bad", "header", "empty"}
    assert sum(1 for r in got.values() if r["status"] == "good") > 500
