"""Exact duplicates by radix partitioning, most significant bytes first.

Texts are split into groups by their first bytes, these groups by the bytes that follow, and so on.
A group is done when it has one text left or when its texts end; texts that stayed together to
their end are equal, without any digest. Digits are runs of bytes that grow from one split to
the next, so a long text takes few splits. Most texts differ from all others early and leave
then; only the rest is written and read again, and only until it ends.

Groups are counted before they are shuffled and never gathered, so a text may have any number
of copies.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from killfeed.llm.joins import join_groups, stored
from killfeed.sources.tables import read_table


def _digit(depth: int, width: int) -> Column:
    return F.substring("text", depth + 1, width)


def equal_text_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", keep: tuple[str, ...] = (),
                      first: int = 128, widest: int = 1 << 15, share: int = 1000) -> DataFrame:
    """Which rows have exactly the same text, and which row of each such group stays.

    Returns ``doc_id``, the columns named in ``keep``, ``keep_id``, ``group_size`` and ``kept`` for every row. The row
    with the largest id stays; of rows that share that id too, one of them. A null text counts as
    empty, a null id as smaller than any other. Texts are compared byte by byte: case, spaces and
    accents all matter. The first split compares ``first`` bytes, the next ``widest / 8`` and later ones
    ``widest``; groups of at least one ``share``-th of the rows are joined by broadcast. These three do not
    change the result.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit("")).cast("binary")
    source = docs.select(F.struct(F.col(id_column).alias("doc_id"), *keep).alias("own"), text.alias("text"))
    source = source.withColumn("digit", _digit(0, first))
    shared = source.groupBy("digit").agg(F.count("*").alias("members")).where("members > 1")
    total = source.count()

    def result(done: DataFrame, keep_id: Column, size: Column, kept: Column) -> DataFrame:
        return done.select("own.*", keep_id.alias("keep_id"), size.cast("long").alias("group_size"), kept.alias("kept"))

    def alone(rows: DataFrame) -> DataFrame:
        return result(rows.where("members is null"), F.col("own.doc_id"), F.lit(1), F.lit(True))

    done = [alone(join_groups(source.drop("text"), shared, ["digit"], "members", total, share))]
    left = stored(join_groups(source, shared, ["digit"], "members", total, share).where("members is not null")
                  .select("own", "text", F.monotonically_increasing_id().alias("row"),
                          F.lit(0).cast("long").alias("group")))
    depth, width = 0, max(first, widest // 8)
    while total := left.count():
        digits = left.withColumn("digit", _digit(depth, width))
        groups = (digits.groupBy("group", "digit")
                  .agg(F.count("*").alias("members"), F.max(F.struct("own.doc_id", "row")).alias("last"))
                  .where("members > 1"))
        goes_on = F.col("members").isNotNull() & (F.octet_length("digit") == width)
        split = stored(join_groups(digits, groups, ["group", "digit"], "members", total, share)
                       .select("own", "row", "members", "last", F.when(goes_on, F.col("text")).alias("text")))
        ended = split.where("members is not null and text is null")
        done += [alone(split), result(ended, F.col("last.doc_id"), F.col("members"), F.col("row") == F.col("last.row"))]
        # A row's number is unique, so that of a group's last row names the group.
        left = split.where("text is not null").select("own", "text", "row", F.col("last.row").alias("group"))
        depth, width = depth + width, widest
    return reduce(DataFrame.unionByName, done)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the one that stays of all with the same text, and a digest of that text."""
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", digest.alias("text_sha256"))
    return equal_text_groups(docs, keep=("text_sha256",))
