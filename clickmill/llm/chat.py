"""Chat transcripts as training windows of a limited length.

Running sums of turn tokens cut a conversation at turn borders. Each window
opens with the conversation's system turn, repeats a limited history of the
turns before it, and then has new turns. The loss mask covers the assistant's
new turns only, so that every assistant text is learned exactly once.
Everything is built-in DataFrame functions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickmill.session import stored

#: Strings with a meaning in this template or in other common ones.
CONTROL = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
END_OF_TURN = "</s>\n"
#: Rough tokens of a text: pieces of words, short numbers, single marks.
TOKEN = r"\p{L}{1,6}|\p{N}{1,3}|[^\s\p{L}\p{N}]"
TURN_OVERHEAD = 4
#: Turns whose running sum one task computes; longer conversations are summed in parts.
TURNS_SUMMED_AT_ONCE = 256


def escape(text: Column) -> Column:
    """Put a backslash inside every control string; own backslashes are doubled."""
    inside = "|".join(f"(?<={re.escape(c[0])})(?={re.escape(c[1:])})" for c in CONTROL)
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), inside, r"\\")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    inside = "|".join(rf"(?<={re.escape(c[0])})\\(?={re.escape(c[1:])})" for c in CONTROL)
    return F.replace(F.regexp_replace(text, inside, ""), F.lit("\\\\"), F.lit("\\"))


def _turns_with_running_sums(conversations: DataFrame) -> DataFrame:
    """Escaped turns with their tokens, number in the conversation and tokens before them."""
    text, role = (F.coalesce(F.col(c), F.lit("")) for c in ("text", "role"))
    turns = conversations.select(
        "conv_id", "turn",
        F.coalesce(F.floor(F.col("turn") / TURNS_SUMMED_AT_ONCE), F.lit(-(1 << 60))).alias("part"),
        F.concat(F.lit("<|"), escape(role), F.lit("|>\n")).alias("head"), escape(text).alias("body"),
        (role == "assistant").alias("learned"), (role == "system").alias("is_system"),
        (F.regexp_count(text, F.lit(TOKEN)) + TURN_OVERHEAD).cast("long").alias("tokens"),
    )
    so_far = Window.partitionBy("conv_id", "part").orderBy("turn", "head", "body").rowsBetween(Window.unboundedPreceding, -1)
    parts_before = Window.partitionBy("of").orderBy("of_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = turns.groupBy(F.col("conv_id").alias("of"), F.col("part").alias("of_part")).agg(
        F.sum("tokens").alias("t"), F.count("*").alias("n")
    ).select("of", "of_part", *[F.coalesce(F.sum(c).over(parts_before), F.lit(0)).alias(f"{c}_before") for c in "tn"])
    return (
        turns.withColumn("t", F.coalesce(F.sum("tokens").over(so_far), F.lit(0)))
        .withColumn("n", F.count("*").over(so_far))
        .join(parts, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("part") == F.col("of_part")))
        .withColumn("start", F.col("t") + F.col("t_before")).withColumn("number", F.col("n") + F.col("n_before"))
        .drop("t", "n", "t_before", "n_before", "of", "of_part", "part", "turn")
    )


def format_conversations(conversations: DataFrame, budget: int = 1024, history: int = 256) -> DataFrame:
    """Training windows of ``conversations`` (one row per turn: ``conv_id, turn, role, text``).

    Returns per window ``conv_id``, ``window`` (tokens of the conversation
    before its new turns; orders the windows), ``formatted``, ``n_repeated``
    (turns at the start that earlier windows hold too) and ``loss_spans``
    (``start`` and ``length`` in characters of ``formatted``). Only a turn
    that is longer than the room for new turns makes a window exceed
    ``budget``. Null roles and texts count as empty; turns with equal or null
    numbers are put in order of role and text; repeated rows stay; a null
    ``conv_id`` is a conversation of its own.
    """
    turns = stored(_turns_with_running_sums(conversations), "chat_turns")  # read several times below
    systems = turns.where("number = 0 and is_system").select(
        F.col("conv_id").alias("of"), F.col("tokens").alias("system_tokens"), F.struct("head", "body").alias("system")
    )
    same = F.col("conv_id").eqNullSafe(F.col("of"))
    room = F.greatest(F.lit(budget - history) - F.coalesce("system_tokens", F.lit(0)), F.lit(1))
    turns = turns.join(systems.drop("system"), same, "left").withColumn("room", room).drop("of", "system_tokens")

    # Turns that start in one stretch of ``room`` tokens fit a window, save perhaps the last.
    end = F.col("start") + F.col("tokens")
    first = F.min("start").over(Window.partitionBy("conv_id", F.floor(F.col("start") / F.col("room"))))
    turns = turns.withColumn("first", first).withColumn(
        "window", F.when(end - F.col("first") > F.col("room"), F.col("start")).otherwise(F.col("first"))
    )
    # A turn is repeated in every window that opens at most ``history`` tokens after the turn's start. Those
    # windows open in the turn's own stretch of ``history`` tokens or in the next one.
    stretch = max(history, 1)
    opened = F.floor(F.col("window") / stretch)
    openings = turns.where("start = window").select(
        F.col("conv_id").alias("of"), "window", F.explode(F.array(opened, opened - 1)).alias("of_stretch")
    ).groupBy("of", "of_stretch").agg(F.collect_list("window").alias("openings"))
    turns = turns.join(openings, same & (F.floor(F.col("start") / stretch) == F.col("of_stretch")), "left").drop("of", "of_stretch")
    later = F.when(~((F.col("number") == 0) & F.col("is_system")), F.filter(
        "openings", lambda w: (w > F.col("start")) & (w - F.col("start") <= history)
    ))
    placed = turns.withColumn("place", F.explode(F.concat(
        F.array(F.struct(F.col("window").alias("window"), F.lit(False).alias("again"))),
        F.coalesce(F.transform(later, lambda w: F.struct(w.alias("window"), F.lit(True).alias("again"))), F.array()),
    )))
    windows = placed.groupBy("conv_id", "place.window").agg(
        F.sort_array(F.collect_list(F.struct(
            "number", "head", "body", "place.again", (F.col("learned") & ~F.col("place.again")).alias("learned")
        ))).alias("turns"),
    )

    kept = F.when((F.col("window") > 0) & F.col("system").isNotNull(), F.array(F.struct(
        F.lit(0).cast("long").alias("number"), F.col("system.head").alias("head"), F.col("system.body").alias("body"),
        F.lit(True).alias("again"), F.lit(False).alias("learned"),
    )))
    windows = windows.join(systems.drop("system_tokens"), same, "left").withColumn(
        "turns", F.when(kept.isNotNull(), F.concat(kept, "turns")).otherwise(F.col("turns"))
    )

    def advance(state: Column, turn: Column) -> Column:
        body = state["at"] + F.length(turn["head"])
        span = F.struct(body.alias("start"), F.length(turn["body"]).alias("length"))
        return F.struct(
            (body + F.length(turn["body"]) + len(END_OF_TURN)).alias("at"),
            F.when(turn["learned"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"),
        )

    none = F.array().cast("array<struct<start:int,length:int>>")
    return windows.select(
        "conv_id", "window",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END_OF_TURN))), "").alias("formatted"),
        F.size(F.filter("turns", lambda t: t["again"])).alias("n_repeated"),
        F.aggregate("turns", F.struct(F.lit(0).alias("at"), none.alias("spans")), advance, lambda s: s["spans"]).alias("loss_spans"),
    )


def read_back(windows: DataFrame) -> DataFrame:
    """What each window's text adds: ``new_turns`` (role, text) and the unescaped ``loss_texts``."""
    pieces = F.split("formatted", re.escape(END_OF_TURN))
    new = F.slice(pieces, F.col("n_repeated") + 1, F.size(pieces) - 1 - F.col("n_repeated"))
    mark = F.lit("|>\n")

    def turn(piece: Column) -> Column:
        at = F.instr(piece, mark)
        return F.struct(
            unescape(F.substring(piece, F.lit(3), at - 3)).alias("role"),
            unescape(F.substring(piece, at + 3, F.length(piece))).alias("text"),
        )

    return windows.select(
        "*", F.transform(new, turn).alias("new_turns"),
        F.transform("loss_spans", lambda s: unescape(
            F.substring(F.col("formatted"), s["start"] + 1, s["length"])
        )).alias("loss_texts"),
    )


def conversation_digests(conversations: DataFrame, budget: int = 1024, history: int = 256) -> DataFrame:
    """One row per conversation that proves what its windows hold.

    ``turns_sha256`` is over role, line feed, text, line feed of every turn
    and ``loss_sha256`` over all text under the loss mask, both read back
    from the formatted windows. A digest over a conversation needs its text
    in one value; the windows themselves never do.
    """
    parts = read_back(format_conversations(conversations, budget, history)).select(
        "conv_id", "window", F.length("formatted").alias("chars"), F.size("new_turns").alias("n"),
        F.array_join(F.transform("new_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("turns"),
        F.array_join("loss_texts", "").alias("loss"),
    )
    whole = parts.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"), F.sum(F.length("loss")).alias("loss_chars"),
        F.sort_array(F.collect_list(F.struct("window", "turns", "loss"))).alias("parts"),
    )
    digest = {name: F.sha2(F.array_join(F.col(f"parts.{name}"), ""), 256) for name in ("turns", "loss")}
    return whole.select(
        "conv_id", "n_turns", digest["turns"].alias("turns_sha256"), "loss_chars",
        digest["loss"].alias("loss_sha256"), "formatted_chars",
    )
