"""Chats formatted as training texts that fit a token budget."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Each turn is written as MARK + role + MARK_END + text, role and text escaped.
MARK, MARK_END = "<|", "|>"
TURN_MARK = r"<\|"


def escape(text: Column) -> Column:
    """Text in which neither mark can occur, reversed by ``unescape``: backslashes
    are doubled, then a single one splits each mark."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(doubled, F.lit("<|"), F.lit("<\\|")), F.lit("|>"), F.lit("|\\>"))


def unescape(text: Column) -> Column:
    joined = F.replace(F.replace(text, F.lit("|\\>"), F.lit("|>")), F.lit("<\\|"), F.lit("<|"))
    return F.replace(joined, F.lit("\\\\"), F.lit("\\"))


def chat_windows(turns: DataFrame, budget: int = 2048, history: int = 512) -> DataFrame:
    """Formats conversations (``conv_id``, ``turn``, ``role``, ``text``) as windows
    of whole turns.

    A turn's tokens are estimated as a quarter of its UTF-8 bytes, plus 4. Prefix
    sums of these cut a conversation every ``budget - history`` tokens. The turns
    between two cuts are a window's new turns; one that a cut goes through has a
    window to itself. Before the new turns come the conversation's system turn, if it
    opens with one, and the last turns of the window before, up to ``history``
    tokens; each only as far as the budget allows. So a window exceeds the budget
    only if a single turn does, which then stands alone. Only new assistant turns
    are targets, so each is learned once.

    Returns ``conv_id``, ``window``, ``formatted``, ``n_context`` (how many turns
    at the start are repeated) and ``targets``: (start, end) of the loss mask in
    code points. Null texts and roles count as empty; turns with equal or null
    numbers are ordered by number, nulls first, then role and text, and repeated
    rows are repeated turns. Rows with a null ``conv_id`` are one conversation.
    """
    if not 0 < 2 * history <= budget:
        raise ValueError("history must be positive and at most half the budget")
    span = budget - history
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    conversation = Window.partitionBy("conv_id").orderBy(*order)
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    numbered = (
        turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
        .withColumn("position", F.row_number().over(conversation))
        .withColumn("tokens", F.ceil(F.octet_length("text") / 4) + 4)
        .withColumn("before", F.sum("tokens").over(conversation.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("before", F.coalesce("before", F.lit(0)))
        .withColumn("window", 2 * F.floor(F.col("before") / span) + (F.floor((F.col("before") + F.col("tokens") - 1) / span) > F.floor(F.col("before") / span)).cast("long"))
        .withColumn("is_system", (F.col("position") == 1) & (F.col("role") == "system"))
        .withColumn("last_window", F.max("window").over(Window.partitionBy("conv_id")))
    )
    later = Window.partitionBy("conv_id").orderBy(F.desc("window")).rangeBetween(Window.unboundedPreceding, -1)
    numbered = numbered.withColumn("next", F.min(F.struct("window", "before")).over(later))
    own = F.array(F.struct(F.col("window").alias("window"), F.lit(False).alias("repeated")))
    again = F.array(F.struct(F.col("next.window").alias("window"), F.lit(True).alias("repeated")))
    recent = F.col("before") >= F.col("next.before") - history
    placed = numbered.select(
        "conv_id", "position", "role", "text", "tokens", "before", "is_system",
        F.explode(F.when(F.col("is_system") & F.isnotnull("next"), F.concat(own, F.transform(
            F.sequence(F.col("window") + 1, F.col("last_window")),
            lambda w: F.struct(w.alias("window"), F.lit(True).alias("repeated")))))
            .when(recent, F.concat(own, again)).otherwise(own)).alias("at"),
    ).select("conv_id", "position", "role", "tokens", "before", "is_system", "at.window", "at.repeated",
             F.concat(F.lit(MARK), escape(F.col("role")), F.lit(MARK_END)).alias("head"), escape(F.col("text")).alias("body"))
    parts = F.array_sort(F.collect_list(F.struct("position", "repeated", "role", "head", "body", "tokens", "before", "is_system")))
    total = lambda parts: F.aggregate(parts, F.lit(0).cast("long"), lambda sum, p: sum + p["tokens"])
    new = F.filter("parts", lambda p: ~p["repeated"])
    windows = (
        placed.groupBy("conv_id", "window").agg(parts.alias("parts")).where(F.size(new) > 0)
        .withColumn("room", budget - total(new))
        .withColumn("system", total(F.filter("parts", lambda p: p["repeated"] & p["is_system"] & (p["tokens"] <= F.col("room")))))
        .withColumn("from", new[0]["before"] - F.least(F.lit(history), F.col("room") - F.col("system")))
        .withColumn("parts", F.filter("parts", lambda p: ~p["repeated"] | F.when(
            p["is_system"], p["tokens"] <= F.col("room")).otherwise(p["before"] >= F.col("from"))))
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def mask(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["head"])
        end = begin + F.length(part["body"])
        new = F.array(F.struct(begin.alias("start"), end.alias("end")))
        is_target = (part["role"] == "assistant") & ~part["repeated"]
        return F.struct(end.alias("at"), F.when(is_target, F.concat(state["spans"], new)).otherwise(state["spans"]).alias("spans"))

    return windows.select(
        "conv_id",
        "window",
        F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"])), "").alias("formatted"),
        F.size(F.filter("parts", lambda p: p["repeated"])).alias("n_context"),
        F.aggregate("parts", start, mask, lambda s: s["spans"]).alias("targets"),
    )


def read_back(windows: DataFrame) -> DataFrame:
    """What a conversation's windows say, read from their text alone: one row per
    ``conv_id`` with its number of turns, the SHA-256 digests of all turns (role,
    line feed, text, line feed) and of all text under the loss mask, and sizes.
    The inverse of ``chat_windows`` up to null roles and texts."""
    turn = lambda part: F.concat(
        unescape(F.substring_index(part, MARK_END, 1)), F.lit("\n"),
        unescape(F.substr(part, F.length(F.substring_index(part, MARK_END, 1)) + len(MARK_END) + 1)), F.lit("\n"))
    new_parts = F.slice(F.split("formatted", TURN_MARK, -1), F.col("n_context") + 2, F.length("formatted") + 1)
    target = lambda s: unescape(F.substr(F.col("formatted"), s["start"] + 1, s["end"] - s["start"]))
    read = windows.select(
        "conv_id", "window", F.length("formatted").alias("n_chars"), F.size(new_parts).alias("n_turns"),
        F.array_join(F.transform(new_parts, turn), "").alias("turns"),
        F.array_join(F.transform("targets", target), "").alias("learned"),
    )
    ordered = lambda name: F.array_join(F.transform(F.array_sort("windows"), lambda w: w[name]), "")
    return (
        read.groupBy("conv_id")
        .agg(F.sum("n_turns").alias("n_turns"), F.sum("n_chars").alias("formatted_chars"),
             F.collect_list(F.struct("window", "turns", "learned")).alias("windows"))
        .select("conv_id", "n_turns", F.sha2(ordered("turns"), 256).alias("turns_sha256"),
                F.length(ordered("learned")).cast("long").alias("loss_chars"),
                F.sha2(ordered("learned"), 256).alias("loss_sha256"), "formatted_chars")
    )
