"""Chat conversations as training windows of a bounded number of tokens.

Running sums of the turns' tokens cut a conversation between turns. Each window
after the first starts with the opening system turn and the last turns before
it, for context. The loss mask covers what an assistant says where it is new, so
every answer is learned once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.text import word_count

BUDGET = 2048
HISTORY_TURNS = 2
TURN_TOKENS = 4
START, BODY, END = "<|start|>", "<|text|>", "<|end|>"
# Control strings of this and other common templates begin with one of these characters and go on as
# the look-ahead says. One more backslash between the two makes a text harmless; one fewer restores it.
_OPEN, _REST = r"([<\[])", r"(?=\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _OPEN + r"(\\*)" + _REST, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _OPEN + r"\\(\\*)" + _REST, "$1$2")


def chat_windows(turns: DataFrame, budget: int = BUDGET, history_turns: int = HISTORY_TURNS,
                 tokens: Column | None = None) -> DataFrame:
    """Windows of ``turns`` (conv_id, turn, role, text): ``conv_id``,
    ``window`` (ascending), ``text``, ``n_context`` (repeated turns at its
    start) and ``loss_spans`` (start and length in ``text``, in code points).

    ``tokens`` counts a turn's tokens (default: its words); each turn counts
    ``TURN_TOKENS`` more. The opening system turn always has its place. New
    turns get half of ``budget``, or what the system turn leaves of it; history
    gets the rest, up to a quarter, and turns beyond that are not repeated. A
    window goes over the budget, whole, only if the system turn leaves no room
    or does not fit together with a single new turn.
    Turns of one number stand by role, then text; null roles and texts are
    empty; rows with a null conv_id are one conversation; an empty table gives
    no rows; other columns are not read.
    """
    count = word_count(F.col("text")) if tokens is None else tokens.cast("long")
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"), (count + TURN_TOKENS).alias("_tokens"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    quarter = budget // 4
    turns = turns.select("*", F.row_number().over(order).alias("_n"), F.sum("_tokens").over(upto).alias("_end"),
                         F.first(F.struct("role", "text", "_tokens")).over(upto).alias("_opening"))
    start = F.col("_end") - F.col("_tokens")
    room = budget - F.when(F.col("_opening.role") == "system", F.col("_opening._tokens")).otherwise(0)
    # Without any room each window is too long; then the usual share keeps their number, and so the repeats, small.
    turns = turns.withColumn("_room", room).withColumn(
        "_step", F.when(F.col("_room") > 1, F.least(F.floor(F.col("_room") / 2), F.lit(quarter))).otherwise(quarter))
    # Turns of up to a step that start in the same step need no more than two steps.
    turns = turns.withColumn("_window", F.floor(start / F.col("_step")) * 2 + (F.col("_tokens") > F.col("_step")).cast("long"))
    ahead = lambda column, by: F.lead(column, by).over(order) if by else F.col(column)
    opening = (F.col("_n") == 1) & (F.col("role") == "system")
    first = F.coalesce(F.lag("_window").over(order) != F.col("_window"), F.lit(False))
    retained = first & (F.col("_opening.role") == "system")
    history = lambda d: F.least(F.lit(quarter), F.col("_room") - F.greatest(F.col("_step") * 2, ahead("_tokens", d)))
    place = lambda when, window, n, role, text, new: F.when(when, F.struct(
        window.alias("window"), n.alias("n"), role.alias("role"), text.alias("text"), F.lit(new).alias("new")))
    own = lambda when, window, new: place(when, window, F.col("_n"), F.col("role"), F.col("text"), new)
    repeats = [own(~opening & (ahead("_window", d) != ahead("_window", d - 1)) & (ahead("_end", d - 1) - start <= history(d)),
                   ahead("_window", d), False) for d in range(1, history_turns + 1)]
    system = place(retained, F.col("_window"), F.lit(1), F.col("_opening.role"), F.col("_opening.text"), False)
    placed = turns.select("conv_id", F.array(own(F.lit(True), F.col("_window"), True), system, *repeats).alias("_all")) \
        .select("conv_id", F.explode(F.array_compact("_all")).alias("_t")).select("conv_id", "_t.*")

    head = F.concat(F.lit(START), escape(F.col("role")), F.lit(BODY))
    parts = placed.select("conv_id", "window", "n", "new", "role", head.alias("_head"), escape(F.col("text")).alias("_body"))
    before = Window.partitionBy("conv_id", "window").orderBy("n").rowsBetween(Window.unboundedPreceding, -1)
    size = F.char_length("_head") + F.char_length("_body") + len(END)
    parts = parts.withColumn("_start", F.coalesce(F.sum(size).over(before), F.lit(0)) + F.char_length("_head"))
    target = F.when(F.col("new") & (F.col("role") == "assistant"), F.struct(
        F.col("_start").cast("int").alias("start"), F.char_length("_body").alias("length")))
    return parts.groupBy("conv_id", "window").agg(
        F.array_sort(F.collect_list(F.struct("n", F.concat("_head", "_body", F.lit(END)).alias("turn")))).alias("_turns"),
        F.count(F.when(~F.col("new"), 1)).cast("int").alias("n_context"),
        F.array_sort(F.collect_list(target)).alias("loss_spans")) \
        .select("conv_id", "window", F.array_join("_turns.turn", "").alias("text"), "n_context", "loss_spans")


def read_windows(windows: DataFrame) -> DataFrame:
    """The conversations that ``chat_windows`` wrote: ``conv_id``, ``turns``
    (role and text, in order), ``targets`` (the texts under the loss mask, in
    order) and ``formatted_chars``."""
    part = lambda t: F.struct(unescape(F.substring_index(t, BODY, 1)).alias("role"),
                              unescape(F.substring_index(F.substring_index(t, BODY, -1), END, 1)).alias("text"))
    parts = F.split("text", r"<\|start\|>")
    return windows.select(
        "conv_id", "window", F.char_length("text").alias("chars"),
        F.transform(F.slice(parts, F.col("n_context") + 2, F.size(parts)), part).alias("turns"),
        F.transform("loss_spans", lambda s: unescape(F.substring(F.col("text"), s["start"] + 1, s["length"]))).alias("targets")) \
        .groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("window", "turns", "targets"))).alias("_all"),
                                F.sum("chars").alias("formatted_chars")) \
        .select("conv_id", F.flatten("_all.turns").alias("turns"), F.flatten("_all.targets").alias("targets"),
                "formatted_chars")


def format_report(turns: DataFrame) -> DataFrame:
    """Format ``turns`` and read them back: digests of each conversation's
    turns and of what its loss mask covers."""
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    digest = lambda strings: F.sha2(F.array_join(strings, "").cast("binary"), 256)
    return read_windows(chat_windows(turns)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), digest(lines).alias("turns_sha256"),
        F.char_length(F.array_join("targets", "")).cast("long").alias("loss_chars"), digest(F.col("targets")).alias("loss_sha256"),
        "formatted_chars")
