"""Conversations as training texts: budgeted windows of whole turns with a loss mask.

Each turn is written as ``<|role|>``, a line break, its text, ``<|end|>`` and a line break. Control
strings inside a text get a backslash, backslashes are doubled, and reading undoes both. Running
sums of turn sizes choose where windows begin, always at a turn. Every window keeps a leading system
turn and repeats a little history; the loss covers each assistant text once, where it is new.

Everything here is DataFrame and SQL expressions, evaluated inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Strings that steer this template or other common ones; a backslash goes after their first sign.
CONTROL = r"([<\[])(?=\||/?s>|/?INST\]|<SYS>>|</SYS>>)"
END = "<|end|>\n"


def escape(text: Column) -> Column:
    """Make a text free of control strings."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"\\(?s:(.))", "$1")


def format_chats(turns: DataFrame, budget: int = 2048, history: int = 2,
                 history_budget: int = 512) -> DataFrame:
    """Write conversations (``conv_id``, ``turn``, ``role``, ``text``) as windows of whole turns.

    A turn counts a token for every four bytes, and four for its marks. New turns fill a window
    up to ``budget`` less the system turn and ``history_budget``; a longer turn has a
    window of its own. A window after the first repeats at most ``history`` turns
    from before it, as far as they fit into ``history_budget``.

    Returns ``conv_id``, ``window``, ``n_repeated`` (leading turns seen before), ``text`` and
    ``loss``, the spans (begin and end, in characters of ``text``) of new assistant texts. Null roles
    and texts count as empty, repeated rows as turns of their own; rows order by turn, then role
    and text. Null ids make one conversation. Other columns are ignored.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    earlier = (Window.partitionBy("conv_id").orderBy("turn", "role", "text")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    size = F.expr("octet_length(text) div 4 + 5")
    turns = turns.withColumn("sum", F.sum(size).over(earlier))
    chats = (turns.groupBy("conv_id")
             .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text", "sum"))).alias("turns"))
             .withColumn("sums", F.expr("concat(array(0L), transform(turns, t -> t.sum))"))
             .withColumn("system", F.expr("if(turns[0].role = 'system', 1, 0)"))
             .withColumn("room", F.expr(f"{budget - history_budget}L - if(system = 1, sums[1], 0L)")))
    # A window ends before the turn whose running sum would exceed the room after its begin.
    chats = chats.withColumn("begins", F.expr("""
        aggregate(turns, struct(array(0) as begins, 0L as base, 0L as last, 0 as at),
          (a, t) -> if(a.last > a.base and t.sum - a.base > room,
            struct(concat(a.begins, array(a.at)) as begins, a.last as base, t.sum as last, a.at + 1 as at),
            struct(a.begins as begins, a.base as base, t.sum as last, a.at + 1 as at)),
          a -> a.begins)"""))
    windows = chats.select("conv_id", "turns", "system", "sums", "begins",
                           F.posexplode("begins").alias("window", "begin"))
    windows = (windows.withColumn("end", F.expr("coalesce(get(begins, window + 1), size(turns))"))
               .withColumn("back", F.expr(f"""
                 if(window = 0, 0, size(filter(sequence(1, {max(1, history)}), b -> {history} > 0
                    and begin - b >= system and sums[begin] - sums[begin - b] <= {history_budget})))"""))
               .withColumn("kept", F.expr("if(window = 0, 0, system)"))
               .withColumn("n_repeated", F.expr("back + kept"))
               .withColumn("shown", F.expr("""concat(slice(turns, 1, kept),
                                                     slice(turns, begin - back + 1, end - begin + back))"""))
               .select("conv_id", "window", "n_repeated", "shown"))
    # Role and text are escaped once, in a column of their own.
    role, text = escape(F.col("t.role")), escape(F.col("t.text"))
    pieces = (windows.select("conv_id", "window", "n_repeated", F.posexplode("shown").alias("k", "t"))
              .select("conv_id", "window", "n_repeated", "k", F.concat(F.lit("<|"), role, F.lit("|>\n")).alias("head"),
                      text.alias("body"), (F.col("t.role") == "assistant").alias("answers")))
    written = (pieces.groupBy("conv_id", "window", "n_repeated")
               .agg(F.sort_array(F.collect_list(F.struct("k", "head", "body", "answers"))).alias("p")))
    return written.select(
        "conv_id", "window", "n_repeated",
        F.expr(f"array_join(transform(p, x -> concat(x.head, x.body, '{END}')), '')").alias("text"),
        F.expr(f"""aggregate(p, struct(0 as at, cast(array() as array<struct<begin: int, end: int>>) as spans),
            (a, x) -> struct(a.at + length(x.head) + length(x.body) + {len(END)} as at,
              if(x.answers and x.k >= n_repeated, concat(a.spans, array(struct(
                a.at + length(x.head) as begin, a.at + length(x.head) + length(x.body) as end))), a.spans) as spans),
            a -> a.spans)""").alias("loss"))


def read_chats(formatted: DataFrame) -> DataFrame:
    """Read formatted windows back into conversations.

    Returns ``conv_id``, ``turns`` (role and text of each turn, once and in order), ``loss_text``, all
    text under the loss mask without escapes, and ``formatted_chars``.
    """
    marked = (formatted.select("conv_id", "window", "n_repeated", "text", "loss",
                               F.split("text", r"<\|end\|>\n", -1).alias("parts"))
              .select("conv_id", "window", F.length("text").alias("chars"),
                      F.expr("slice(parts, n_repeated + 1, size(parts) - 1 - n_repeated)").alias("fresh"),
                      F.expr("""array_join(transform(loss, s -> substring(text, s.begin + 1, s.end - s.begin)), '')""")
                      .alias("masked")))
    whole = marked.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("window", "fresh", "masked"))).alias("w"),
        F.sum("chars").alias("formatted_chars"))

    def turn(part: Column) -> Column:
        mark = F.instr(part, "|>\n")
        return F.struct(unescape(F.substring(part, F.lit(3), mark - 3)).alias("role"),
                        unescape(F.substring(part, mark + 3, F.length(part))).alias("text"))

    return whole.select("conv_id", F.transform(F.flatten(F.col("w.fresh")), turn).alias("turns"),
                        unescape(F.array_join("w.masked", "")).alias("loss_text"), "formatted_chars")


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Counts and checksums of what formatted windows hold, per conversation."""
    return read_chats(formatted).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.expr(r"array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '')"), 256)
        .alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"))
