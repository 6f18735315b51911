"""Spelling variants: words that differ by one letter, found through permuterm rotations.

Every word gets a terminator and all its rotations are sorted. Two words that differ in one letter have
rotations that differ in their last letter alone, and a word with one letter less is the common
beginning of both. So each such beginning is a range that holds one word without the letter and the
words with any letter in its place. Ranges hold at most one word a letter, so scanning them is cheap
however many words there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from killfeed.llm.joins import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LATIN_WORD = "[A-Za-zÀ-ÿ]+"
# Ends a word and is no letter, so it occurs in none.
END = "\n"


def lower_ascii(word: Column) -> Column:
    """Lower-case A to Z only; letters with accents stay as they are."""
    plain = F.octet_length(word) == F.char_length(word)
    return F.when(plain, F.lower(word)).otherwise(F.translate(word, UPPER, LOWER))


def words_of(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
             pattern: str = LATIN_WORD) -> DataFrame:
    """Every word of every text with its document's id: ``doc_id``, ``word``. Null texts have none."""
    found = F.explode(F.regexp_extract_all(F.col(text_column), F.lit(pattern), F.lit(0)))
    return (docs.select(F.col(id_column).alias("doc_id"), found.alias("word"))
            .select("doc_id", lower_ascii(F.col("word")).alias("word")))


def near_words(words: DataFrame) -> DataFrame:
    """For every word with near ones, how many there are and the most frequent of them.

    ``words`` has distinct ``word`` and its count ``n``. Two words are near if one inserted, deleted or replaced
    code point makes one of the other. Returns ``word``, ``n_near`` and ``best`` with ``rank`` (minus its count)
    and ``word``; ties go to the smaller word in code-point order.
    """
    size = F.char_length("word")
    twice = F.concat("word", F.lit(END), "word", F.lit(END))
    rotations = (words.select("word", "n", size.alias("size"), twice.alias("twice"),
                              F.explode(F.sequence(F.lit(1), size + 1)).alias("at"))
                 .select("word", "n", F.substring("twice", F.col("at"), F.col("size") + 1).alias("rotation")))
    letter = F.right("rotation", F.lit(1))
    begun = F.expr("left(rotation, char_length(rotation) - 1)")
    ranges = (rotations.select(F.col("rotation").alias("prefix"), F.lit("").alias("letter"), "word", "n")
              .unionByName(rotations.where(letter != END)
                           .select(begun.alias("prefix"), letter.alias("letter"), "word", "n")))
    # One letter too many in a run of equal ones gives the same word wherever it goes; it counts where the run begins.
    begins = F.col("letter") != F.right("prefix", F.lit(1))
    member = F.struct((-F.col("n")).alias("rank"), "word", "letter", begins.alias("begins"))
    groups = (ranges.groupBy("prefix").agg(F.sort_array(F.collect_list(member)).alias("members"))
              .where(F.size("members") > 1)
              .select("members", F.exists("members", lambda m: m["letter"] == "").alias("shorter"),
                      F.size(F.filter("members", lambda m: (m["letter"] != "") & m["begins"])).cast("long").alias("longer")))
    other = F.when(F.col("m.word") == F.col("members")[0]["word"], F.col("members")[1]).otherwise(F.col("members")[0])
    replaced = F.size("members") - 1 - F.col("shorter").cast("int")
    links = (F.when(F.col("m.letter") == "", F.col("longer"))
             .otherwise(replaced + (F.col("shorter") & F.col("m.begins")).cast("int")))
    return (groups.select("*", F.explode("members").alias("m"))
            .select("m.word", links.alias("links"), F.struct(other["rank"].alias("rank"), other["word"].alias("word")).alias("best"))
            .groupBy("word").agg(F.sum("links").alias("n_near"), F.min("best").alias("best")))


def spelling_forms(occurrences: DataFrame, min_length: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """The usual spelling of every word that is seen often enough to judge.

    ``occurrences`` has one row for each time a ``word`` is used; other columns are ignored. Words have at least
    ``min_length`` code points and ``min_count`` occurrences; null words are ignored. A word's ``form`` is its near
    word with the most occurrences (ties: smallest in code-point order), if that has at least ``ratio`` times as
    many as the word itself, else null. ``root`` follows forms to the last one and is the word itself where it has no
    form. Returns ``word``, ``n``, ``n_near``, ``form``, ``form_n`` and ``root``. ``ratio`` must be above 1, or
    forms could lead back to a word.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1")
    words = stored(occurrences.where(F.char_length("word") >= min_length).groupBy("word")
                   .agg(F.count("*").alias("n")).where(F.col("n") >= min_count))
    usual = -F.col("best.rank") >= ratio * F.col("n")
    forms = stored(words.join(near_words(words), "word", "left")
                   .select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                           F.when(usual, F.col("best.word")).alias("form"), F.when(usual, -F.col("best.rank")).alias("form_n")))
    # Every step doubles the length of the path followed; counts at least double along it, so it is short.
    paths = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = paths.select(F.col("word").alias("root"), F.col("root").alias("next"))
        paths = stored(paths.join(onward, "root", "left")
                       .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("went_on")))
        if paths.where("went_on").isEmpty():
            break
        paths = paths.drop("went_on")
    return (forms.join(paths.select("word", "root"), "word", "left")
            .select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root")))
