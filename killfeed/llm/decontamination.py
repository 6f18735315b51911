"""Benchmark items found in documents, by fingerprints of item-sized windows.

1. The five-word shingles of every document are matched with those of the benchmark; a shared
   shingle aligns an item with a window of the item's own length.
2. Each such window gets a 64-bit SimHash of its words. Fingerprints are cut into blocks, one
   more than the radius, so two fingerprints within the radius agree in a block; an index
   on the blocks finds every item within the radius. A few similar texts differ in more bits;
   for them, the items that a window was aligned with are candidates too.
3. The exact similarity of window and item decides: their shingles as weighted sets, each
   weighing as often as it occurs.

Everything here is DataFrame and SQL expressions, evaluated inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from killfeed.session import checkpoint_dir
from killfeed.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]+"
#: Benchmarks of up to this many shingles are sent to every task; larger ones are shuffled.
BROADCAST_SHINGLES = 1_000_000
#: The keys of up to this many documents that share a shingle are sent to every task, which then picks their
#: texts where they are read; with more, all texts are shuffled.
BROADCAST_KEYS = 2_000_000


def word_hashes(text: Column) -> Column:
    """A hash of every word of a text in lower case."""
    words = F.split(F.lower(text), SPACE)
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def shingle_hashes(words: str, length: int) -> Column:
    """Hashes of all runs of ``length`` words in a column of word hashes; none if there are fewer."""
    parts = ", ".join(f"{words}[i + {k}]" for k in range(length))
    return F.expr(f"if(size({words}) < {length}, cast(array() as array<bigint>), "
                  f"transform(sequence(0, greatest(size({words}) - {length}, 0)), i -> xxhash64({parts})))")


def simhash(words: str) -> Column:
    """64-bit fingerprint: each bit is the majority of that bit over all word hashes."""
    return F.expr(f"""aggregate(sequence(0, 63), 0L, (f, b) -> f | if(
        2 * aggregate({words}, 0, (n, h) -> n + cast(shiftright(h, b) & 1L as int)) > size({words}),
        shiftleft(1L, b), 0L))""")


def _blocks(fingerprint: str, radius: int) -> Column:
    """Number and bits of each of ``radius + 1`` blocks of a fingerprint."""
    cuts = [64 * k // (radius + 1) for k in range(radius + 2)]
    return F.array(*[F.expr(f"{k}L << 32 | (shiftright({fingerprint}, {low}) & {(1 << (high - low)) - 1}L)")
                     for k, (low, high) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))])


def weighted_similarity(a: str, b: str) -> Column:
    """Shared weight over total weight of two arrays of shingles that may repeat."""
    shared = (f"aggregate(array_intersect({a}, {b}), 0, (n, s) -> n + least("
              f"size(filter({a}, x -> x = s)), size(filter({b}, x -> x = s))))")
    return F.expr(f"{shared} / (size({a}) + size({b}) - {shared})")


def find_leaks(docs: DataFrame, benchmark: DataFrame, length: int = 5, similarity: float = 0.75,
               radius: int = 15, aligned: bool = True) -> DataFrame:
    """Find where documents (``doc_id``, ``text``) repeat benchmark items (``item_id``, ``text``).

    Returns one row per document and item: ``doc_id``, ``item_id``, ``first_word`` (from 0) and
    ``n_words`` of the most similar window, and its ``similarity``, at least ``similarity``. A window is
    compared with the items whose fingerprint is within ``radius`` bits and, with ``aligned``, with those it
    shares an aligned shingle with; fingerprints alone miss about one in a hundred of the less similar pairs.
    Words are compared in lower case and split at ASCII white space. Null texts, and items or documents of
    fewer than ``length`` words, match nothing; repeated rows are reported once. Null ids are reported as
    null. Other columns are ignored.
    """
    items = (benchmark.select("item_id", word_hashes(F.col("text")).alias("item_words"))
             .where(F.size("item_words") >= length).distinct()
             .withColumn("item_shingles", shingle_hashes("item_words", length))
             .withColumn("n_words", F.size("item_words")).withColumn("item", F.xxhash64("item_words")))
    places = (items.select("item", "n_words", F.posexplode("item_shingles").alias("place", "shingle")).distinct())
    small = places.count() <= BROADCAST_SHINGLES
    prints = items.select("item_id", "item", "n_words", "item_shingles", simhash("item_words").alias("item_print"))

    def keys(fingerprint: str, items: Column) -> Column:
        return F.explode(F.concat(_blocks(fingerprint, radius), items) if aligned else _blocks(fingerprint, radius))

    index = prints.withColumn("block", keys("item_print", F.array("item")))
    if small:
        places, index = F.broadcast(places), F.broadcast(index)

    docs = docs.select("doc_id", "text").withColumn("key", F.xxhash64("doc_id", "text"))
    hashed = docs.select("key", word_hashes(F.col("text")).alias("words"))
    hits = (hashed.select("key", F.size("words").alias("total"),
                          F.posexplode(shingle_hashes("words", length)).alias("at", "shingle"))
            .join(places, "shingle")
            .select("key", F.greatest(F.lit(0), F.least(F.col("at") - F.col("place"),
                                                        F.col("total") - F.col("n_words"))).alias("first_word"),
                    "n_words", "item")
            .groupBy("key", "first_word", "n_words").agg(F.collect_set("item").alias("aligned")))
    checkpoint_dir(docs.sparkSession)
    spans = (hits.groupBy("key").agg(F.collect_list(F.struct("first_word", "n_words", "aligned")).alias("spans"))
             .checkpoint())
    if spans.count() <= BROADCAST_KEYS:
        docs = docs.join(F.broadcast(spans.select("key")), "key", "left_semi")
    windows = (docs.join(spans, "key").select("doc_id", word_hashes(F.col("text")).alias("words"), "spans")
               .select("doc_id", "words", F.explode("spans").alias("span"))
               .select("doc_id", "span.*", F.expr("slice(words, span.first_word + 1, span.n_words)").alias("part"))
               .withColumn("print", simhash("part")).withColumn("shingles", shingle_hashes("part", length)))
    near = (windows.withColumn("block", keys("print", F.col("aligned"))).drop("part")
            .join(index, ["n_words", "block"])
            .where((F.col("block") == F.col("item"))
                   | (F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= radius))
            .drop("block", "print", "item_print", "item", "aligned").distinct())
    scored = near.withColumn("similarity", weighted_similarity("shingles", "item_shingles"))
    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("start"), "n_words")).alias("best")
    return (scored.where(F.col("similarity") >= similarity).groupBy("doc_id", "item_id").agg(best)
            .select("doc_id", "item_id", (-F.col("best.start")).alias("first_word"), "best.n_words",
                    "best.similarity"))


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that documents repeat."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
