"""Built-in column expressions: distance, grid cells, exact rounding and top k.

Everything here is a Catalyst expression, so it runs inside whole-stage code
generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POSITIONS = ("killer_position_x", "killer_position_y", "victim_position_x", "victim_position_y")

# Size of a map grid cell in position units (centimetres): 8 metres.
CELL_SIZE = 800

# Game-clock bounds of the match phases, in seconds: the first zone shrinks at
# 250 s, and play after 1200 s counts as late game.
FIRST_SHRINK_S = 250
LATE_GAME_S = 1200


def kill_distance_m(kx: str = "killer_position_x", ky: str = "killer_position_y",
                    vx: str = "victim_position_x", vy: str = "victim_position_y") -> Column:
    """Killer-to-victim distance in metres (positions are centimetres)."""
    dx = F.col(kx) - F.col(vx)
    dy = F.col(ky) - F.col(vy)
    return F.sqrt(dx * dx + dy * dy) / 100


def positions_present(*cols: str) -> Column:
    """All given position columns are non-null (zeros allowed)."""
    cols = cols or POSITIONS
    cond = F.col(cols[0]).isNotNull()
    for c in cols[1:]:
        cond = cond & F.col(c).isNotNull()
    return cond


def positions_nonzero(*cols: str) -> Column:
    """All given position columns are non-null and non-zero."""
    cols = cols or POSITIONS
    cond = F.col(cols[0]).isNotNull() & (F.col(cols[0]) != 0)
    for c in cols[1:]:
        cond = cond & F.col(c).isNotNull() & (F.col(c) != 0)
    return cond


def killer_positions_present() -> Column:
    return positions_present("killer_position_x", "killer_position_y")


def grid_cell(col: str | Column, size: int = CELL_SIZE) -> Column:
    """Grid cell of a coordinate: ``value / size`` truncated toward zero."""
    c = F.col(col) if isinstance(col, str) else col
    return (c / F.lit(float(size))).cast("int")


def rounded_ratio(numerator: str, denominator: str, digits: int) -> Column:
    """``numerator / denominator`` rounded half up to ``digits`` decimals, exactly.

    Both columns are non-negative integers. Rounding is done in integer
    arithmetic, ``(2 n 10^d + t) div (2 t)``, so it never depends on how a
    binary double happens to sit next to a decimal boundary.
    """
    scale = 10 ** digits
    expr = F.expr(f"(2 * `{numerator}` * {scale} + `{denominator}`) div (2 * `{denominator}`)")
    return (expr / F.lit(float(scale))).cast("double")


def game_phase(time: str = "time") -> Column:
    """'landing' before the first shrink, 'mid' until late game, then 'late'."""
    t = F.col(time)
    return (F.when(t < FIRST_SHRINK_S, F.lit("landing"))
            .when(t < LATE_GAME_S, F.lit("mid"))
            .otherwise(F.lit("late")))


# Causes grouped as zone deaths and as environment deaths; all others are weapons.
ZONE_CAUSES = ("Bluezone", "RedZone")
ENVIRONMENT_CAUSES = ("Falling", "Drown")


def cause_group(killed_by: str = "killed_by") -> Column:
    c = F.col(killed_by)
    return (F.when(c.isin(*ZONE_CAUSES), F.lit("zone"))
            .when(c.isin(*ENVIRONMENT_CAUSES), F.lit("environment"))
            .otherwise(F.lit("weapon")))


def utc_start(date: str | Column = "date") -> Column:
    """A match start like ``2017-11-26T20:59:40+0000`` as a timestamp; null for any other text."""
    text = F.col(date) if isinstance(date, str) else date
    written = text.rlike(r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\+0000\z")
    return F.when(written, F.concat(F.substring(text, 1, 19), F.lit("Z")).try_cast("timestamp"))


def utc_day(time: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows in ``order``; planned as a bounded TakeOrderedAndProject."""
    return df.orderBy(*order).limit(k)
