"""Parsing of landed comma-text lines into typed rows, with a reason for every bad line.

Rules, shared by the batch, incremental and streaming ingests and by the
comma-text readers:

- one trailing carriage return is removed;
- an empty line and a header line (first field exactly the first column's
  name) are skipped, not bad;
- the rest is split on every comma, with no quoting, and needs exactly as many
  fields as the table has columns;
- a blank field is null; text fields keep their exact text;
- integer fields accept an integral number such as ``3`` or ``3.0``, decimal
  fields a finite decimal number; any other non-blank text makes the line bad.

Everything is a built-in expression (split, regex match, cast), so parsing
runs vectorised in the JVM with whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructType

from killfeed.schemas import DEATHS, PLAYERS

# A plain decimal number: optional sign, digits with an optional fraction, and
# an optional exponent. Words such as NaN or Infinity do not match.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Plain fields that need no closer look, by type: short whole numbers, short decimals, any text.
PLAIN_FIELDS = {IntegerType: r"(?:[+-]?[0-9]{1,9}(?:\.0*)?)?", DoubleType: r"(?:[+-]?[0-9]{1,30}(?:\.[0-9]*)?)?",
                StringType: r"[^,]*"}

LINE_KINDS = {"players": PLAYERS, "deaths": DEATHS}

STATUS_GOOD = "good"
STATUS_BAD = "bad"
STATUS_HEADER = "header"
STATUS_EMPTY = "empty"


def strip_carriage_return(line: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def _field_value(raw: Column, dtype) -> Column:
    """Typed value of one raw field (null when blank or invalid)."""
    if isinstance(dtype, (IntegerType, DoubleType)):
        ok = _field_ok(raw, dtype)
        n = raw.try_cast("double")
        return F.when((raw != "") & ok, n.try_cast("int") if isinstance(dtype, IntegerType) else n)
    return F.when(raw != "", raw)


def _field_ok(raw: Column, dtype) -> Column:
    """Whether a non-blank raw field is valid for its type."""
    if isinstance(dtype, (IntegerType, DoubleType)):
        n = raw.try_cast("double")
        number = raw.rlike(NUMBER_PATTERN)
        if isinstance(dtype, IntegerType):
            return number & (n == F.floor(n)) & (F.abs(n) <= 2147483647)
        return number & (F.abs(n) < float("inf"))
    return F.lit(True)


def _first_bad_field(fields: Column, schema: StructType) -> Column:
    """1-based position of the first field that is neither blank nor valid; 0 if none.

    One higher-order expression over the split line, so a status filter that
    the optimizer pushes into the scan splits each line only once or twice.
    """
    kinds = F.array(*[F.lit("i" if isinstance(f.dataType, IntegerType) else
                            "d" if isinstance(f.dataType, DoubleType) else "s")
                      for f in schema.fields])

    def check(x, i):
        kind = F.element_at(kinds, i + 1)
        return ((x == "") | (kind == "s")
                | ((kind == "i") & _field_ok(x, IntegerType()))
                | ((kind == "d") & _field_ok(x, DoubleType())))

    return F.array_position(F.transform(fields, check), False)


def _plain_line(schema: StructType) -> str:
    """Pattern of a whole line whose fields are all blank or plainly written."""
    return r"\A(?s:" + ",".join(PLAIN_FIELDS[type(f.dataType)] for f in schema.fields) + r")\z"


def _plain_value(raw: Column, dtype) -> Column:
    """Typed value of a field already known to be valid or blank."""
    if isinstance(dtype, IntegerType):
        return raw.try_cast("double").cast("int")
    return raw.try_cast("double") if isinstance(dtype, DoubleType) else F.nullif(raw, F.lit(""))


def classify_lines(lines: DataFrame, kind: str, keep: tuple[str, ...] = ("file_name", "line_no"),
                   line_col: str = "line") -> DataFrame:
    """Parse every line; adds ``text``, ``status``, ``reason`` and the typed columns.

    ``status`` is one of good, bad, header or empty; ``reason`` says why a bad
    line is bad. A bad line keeps its valid fields; the others are null. One pattern
    settles most lines, and only the rest have their fields looked at one by
    one. Columns named in ``keep`` are carried through.
    """
    schema: StructType = LINE_KINDS[kind]
    names = [f.name for f in schema.fields]
    keep = list(keep)
    staged = lines.select(*keep, strip_carriage_return(F.col(line_col)).alias("text"))
    staged = staged.select(*keep, "text", F.split("text", ",", -1).alias("_fields"))
    is_empty = F.col("text") == ""
    is_header = F.substring_index("text", ",", 1) == names[0]
    count = F.size("_fields")
    bad_at = _first_bad_field(F.col("_fields"), schema)
    status = (F.when(is_empty, F.lit(STATUS_EMPTY))
              .when(is_header, F.lit(STATUS_HEADER))
              .when(F.col("text").rlike(_plain_line(schema)), F.lit(STATUS_GOOD))
              .when(count != len(names), F.lit(STATUS_BAD))
              .when(bad_at > 0, F.lit(STATUS_BAD))
              .otherwise(F.lit(STATUS_GOOD)))
    names_array = F.array(*[F.lit(n) for n in names])
    reason = (F.when(F.col("status") != STATUS_BAD, F.lit(None).cast("string"))
              .when(count != len(names), F.concat(F.lit(f"expected {len(names)} fields, found "),
                                                  count.cast("string")))
              .otherwise(F.concat(F.lit("not a number: "),
                                  F.try_element_at(names_array, bad_at.cast("int")))))
    staged = staged.select(*keep, "text", "_fields", status.alias("status"))
    typed = []
    for i, f in enumerate(schema.fields):
        raw = F.try_element_at(F.col("_fields"), F.lit(i + 1))
        typed.append(F.when(F.col("status") == STATUS_GOOD, _plain_value(raw, f.dataType))
                     .when(F.col("status") == STATUS_BAD, _field_value(raw, f.dataType)).alias(f.name))
    return staged.select(*keep, "text", "status", reason.alias("reason"), *typed)


def good_rows(classified: DataFrame, kind: str, keep: tuple[str, ...] = ("file_name", "line_no")
              ) -> DataFrame:
    names = [f.name for f in LINE_KINDS[kind].fields]
    return classified.where(F.col("status") == STATUS_GOOD).select(*names, *keep)


def bad_rows(classified: DataFrame) -> DataFrame:
    return (classified.where(F.col("status") == STATUS_BAD)
            .select("file_name", "line_no", "text", "reason"))


def first_deliveries(lines: DataFrame) -> DataFrame:
    """Lines of each file name's earliest delivery (smallest received_at).

    The per-file minimum is a small partial aggregation; the lines are then
    semi-joined to it, which adaptive execution can broadcast or, when one
    file is huge, split as a skewed join.
    """
    first = lines.groupBy("file_name").agg(F.min("received_at").alias("received_at"))
    return lines.join(first, ["file_name", "received_at"], "left_semi")
