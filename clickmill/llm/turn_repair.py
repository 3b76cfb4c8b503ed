"""Repairing the turns of conversations so that users and assistants alternate.

A repaired conversation is empty, or has an optional system turn and then
pairs of a user and an assistant turn. The cheapest edits come from a
Wagner-Fischer alignment of the turns with the alternating target of every
feasible length. Shorter targets are the ends of longer ones, so that one
table serves all lengths. Only a band of it is filled: the cost of a first
alignment limits how many edits a better one can have. Of equally cheap
alignments, the one whose audit comes first in the alphabet is taken.

Only one letter for the role and one for the fault of a turn take part in the
alignment; the texts stay where they are.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: What an edit costs; keeping or changing a truncated turn costs TRUNCATED on top.
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

#: Faults of a turn. The first two have to be deleted.
BLANK, DUPLICATE, CUT_OFF, SOUND = "bdt-"

WHITE_SPACE = " \t\n\x0b\x0c\r"
LEGAL_PAIRS = frozenset(["su", "ua", "au"])
NEVER = 1 << 29

#: Turns whose rows one task puts in order; longer conversations are handled in parts.
TURNS_AT_ONCE = 256

#: Turns up to which every length is aligned in one table, which grows with the square of the turns.
ALIGNED_TURNS = 1000


def fill_band(roles: str, faults: str, width: int) -> np.ndarray:
    """``table[i, k - (n - i) + width]``: lowest cost of turning the turns from ``i`` on into the last ``k`` of a target."""
    n, spread = len(roles), np.arange(2 * width + 1)
    table = np.full((n + 1, 2 * width + 1), NEVER, np.int64)
    for i in range(n, -1, -1):
        k = spread + (n - i - width)
        row = np.where(k == 0, DELETE * (n - i), NEVER)
        if i < n:
            row[:-1] = np.minimum(row[:-1], table[i + 1, 1:] + DELETE)  # the same k, one turn later
            if faults[i] not in (BLANK, DUPLICATE):
                other = np.where(k % 2, roles[i] != "a", roles[i] != "u") * REROLE
                row = np.minimum(row, table[i + 1] + other + TRUNCATED * (faults[i] == CUT_OFF))
        row[k < 0] = NEVER
        row = np.minimum.accumulate(row - INSERT * spread) + INSERT * spread  # any number of inserted turns first
        table[i] = np.minimum(row, NEVER)
        table[i, k < 0] = NEVER
    return table


def read_audit(table: np.ndarray, roles: str, faults: str, i: int, k: int) -> str:
    """The alphabetically first of the cheapest edits that turn the turns from ``i`` on into the last ``k`` of a target."""
    n, width, audit = len(roles), table.shape[1] // 2, []

    def cost(i: int, k: int) -> int:
        place = k - (n - i) + width
        return table[i, place] if k >= 0 and 0 <= place <= 2 * width else NEVER

    while i < n or k:
        here = cost(i, k)
        if i < n and cost(i + 1, k) + DELETE == here:
            audit.append("D")
            i += 1
        elif k and cost(i, k - 1) + INSERT == here:
            audit.append("I")
            k -= 1
        else:
            audit.append("K" if roles[i] == "ua"[k % 2] else "R")
            i, k = i + 1, k - 1
    return "".join(audit)


def align(roles: str, faults: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair, over targets of every feasible length."""
    n, width = len(roles), 4
    while True:
        table = fill_band(roles, faults, width)
        offsets = np.arange(-width, width + 1)
        starts = [(0, int(n + o), "", int(table[0, o + width])) for o in offsets if n + o >= 0 and (n + o) % 2 == 0]
        for i in range(n):  # a target of odd length starts with a system turn, and nothing stands before it
            if roles[i] == "s" and faults[i] not in (BLANK, DUPLICATE):
                before = DELETE * i + TRUNCATED * (faults[i] == CUT_OFF)
                starts += [
                    (i + 1, int(n - i - 1 + o), "D" * i + "K", before + int(table[i + 1, o + width]))
                    for o in offsets if n - i - 1 + o >= 2 and (n - i - 1 + o) % 2 == 0
                ]
        incumbent = min(s[3] for s in starts)
        # An alignment that leaves the band has more than ``width`` insertions or deletions.
        if incumbent < min(INSERT, DELETE) * (width + 1):
            break
        width = incumbent // min(INSERT, DELETE)
    return incumbent, min(
        audit + read_audit(table, roles, faults, i, k) for i, k, audit, cost in starts if cost == incumbent
    )


def align_long(roles: str, faults: str) -> tuple[int, str]:
    """The same as :func:`align` in time that grows with the turns, for very long conversations.

    As the target may have any length, only what it needs next matters:
    anything (0), a user after the system turn (1), an assistant (2), or a
    user or the end (3).
    """
    n = len(roles)
    costs = np.full((n + 1, 4), NEVER, np.int64)

    def edits(i: int, state: int):
        """Possible edits: letter, cost, next turn, next state."""
        wanted = "a" if state == 2 else "u"
        after = 3 if state == 2 else 2
        if i < n:
            yield "D", DELETE, i + 1, state
        yield "I", INSERT, i, after
        if i < n and faults[i] not in (BLANK, DUPLICATE):
            extra = TRUNCATED * (faults[i] == CUT_OFF)
            if state == 0 and roles[i] == "s":
                yield "K", extra, i + 1, 1
            yield ("K", extra, i + 1, after) if roles[i] == wanted else ("R", extra + REROLE, i + 1, after)

    for i in range(n, -1, -1):
        if i == n:
            costs[n, [0, 3]] = 0
        for state in (3, 2, 3, 1, 0):  # insertions lead from 2 to 3 and back
            costs[i, state] = min(costs[i, state], *(c + costs[j, s] for _, c, j, s in edits(i, state)))
    i, state, audit = 0, 0, []
    while i < n or state in (1, 2):
        letter, _, i, state = next(e for e in edits(i, state) if e[1] + costs[e[2], e[3]] == costs[i, state])
        audit.append(letter)
    return int(costs[0, 0]), "".join(audit)


@lru_cache(maxsize=100_000)
def cheapest_repair(roles: str, faults: str) -> tuple[int, str]:
    return align(roles, faults) if len(roles) <= ALIGNED_TURNS else align_long(roles, faults)


def edits_by_turn(roles: str, audit: str) -> list[str]:
    """For every turn its edits: K, D, or the new role's initial; capitals insert a turn before it or, at the end, after it."""
    edits, waiting, pairs, i = [], "", 0, 0
    for letter in audit:
        if letter == "I":
            waiting += "UA"[pairs % 2]
        else:
            edits.append(waiting + ("ua"[pairs % 2] if letter == "R" else letter))
            waiting, i = "", i + 1
        pairs += letter != "D" and not (letter == "K" and roles[i - 1] == "s")
    if waiting:
        edits[-1] += waiting
    return edits


def _in_order(turns: DataFrame) -> DataFrame:
    """Turns with their part of the conversation and a digest that tells equal turns.

    The conversation's id is wrapped, since a null inside a structure equals another one in joins.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    return turns.select(
        F.struct("conv_id").alias("conv"), F.coalesce(F.floor(F.col("turn") / TURNS_AT_ONCE), F.lit(-(1 << 60))).alias("part"),
        "turn", role.alias("role"), text.alias("text"), F.md5(F.concat_ws(":", F.length(role), role, text)).alias("digest"),
    )


def _concat(column: str) -> Column:
    return F.array_join(F.col(column), "")


def plan_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair's cost and audit, and the edits of each part's turns."""
    rest = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = F.when(rest == "", BLANK).when(F.right(rest, F.lit(1)).isin(".", "!", "?"), SOUND).otherwise(CUT_OFF)
    initial = F.substring("role", 1, 1)
    rows = _in_order(turns).select(
        "conv", "part", F.struct(
            "turn", "role", "digest", fault.alias("fault"), F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("initial")
        ).alias("row"),
    )
    parts = rows.groupBy("conv", "part").agg(F.sort_array(F.collect_list("row")).alias("rows"))

    # Texts that an earlier part of the same conversation has too.
    spread = parts.select("conv", "part", F.explode(F.array_distinct("rows.digest")).alias("digest"))
    repeated = spread.groupBy("conv", "digest").agg(F.sort_array(F.collect_list("part")).alias("found")).where(F.size("found") > 1)
    earlier = repeated.select(
        "conv", F.explode(F.slice("found", F.lit(2), F.size("found"))).alias("part"), "digest"
    ).groupBy("conv", "part").agg(F.collect_list("digest").alias("earlier"))
    parts = parts.join(earlier, ["conv", "part"], "left")

    digests, seen = F.col("rows.digest"), F.coalesce("earlier", F.array().cast("array<string>"))
    first_fault = F.transform("rows", lambda r, i: F.when(r["fault"] == BLANK, BLANK).when(
        (F.array_position(digests, r["digest"]) <= i) | F.array_contains(seen, r["digest"]), DUPLICATE
    ).otherwise(r["fault"]))
    known = F.filter("rows.turn", lambda t: t.isNotNull())
    whole = parts.select(
        "conv", F.struct("part", F.array_join("rows.initial", "").alias("roles"), F.array_join(first_fault, "").alias("faults")).alias("part"),
        F.array_min(known).alias("first"), F.array_max(known).alias("last"), F.size(F.array_distinct(known)).alias("numbers"),
    ).groupBy("conv").agg(
        F.sort_array(F.collect_list("part")).alias("parts"),
        F.coalesce(F.max("last") - F.min("first") + 1 - F.sum("numbers"), F.lit(0)).alias("gaps"),
    )

    @F.pandas_udf("cost long, illegal long, audit string, edits array<string>")
    def repair(roles: pd.Series, faults: pd.Series, lengths: pd.Series) -> pd.DataFrame:
        out = []
        for turn_roles, turn_faults, sizes in zip(roles, faults, lengths):
            cost, audit = cheapest_repair(turn_roles, turn_faults)
            edits, ends = edits_by_turn(turn_roles, audit), np.cumsum([0, *sizes])
            illegal = sum(a + b not in LEGAL_PAIRS for a, b in zip(turn_roles, turn_roles[1:]))
            out.append((cost, illegal, audit, [" ".join(edits[a:b]) for a, b in zip(ends, ends[1:])]))
        return pd.DataFrame(out, columns=["cost", "illegal", "audit", "edits"])

    def count(letter: str) -> Column:
        faults = _concat("parts.faults")
        return (F.length(faults) - F.length(F.replace(faults, F.lit(letter), F.lit("")))).cast("long")

    lengths = F.transform("parts.roles", lambda r: F.length(r))
    return whole.withColumn("repair", repair(_concat("parts.roles"), _concat("parts.faults"), lengths)).select(
        "conv.conv_id", "gaps", count(BLANK).alias("blank"), count(DUPLICATE).alias("duplicate"), count(CUT_OFF).alias("truncated"),
        "repair.illegal", "repair.cost", "repair.audit", F.arrays_zip(F.col("parts.part").alias("part"), F.col("repair.edits").alias("edits")).alias("edits"),
    )


def apply_repairs(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired turns: ``conv_id, part, number, edit, turn, role, text``, in order of part, number and ``place``.

    ``edit`` is K for a kept turn, R for a changed role and I for an inserted
    turn, which has an empty text. Deleted turns are left out.
    """
    of_part = plans.select(F.struct("conv_id").alias("conv"), F.inline("edits"))
    order = Window.partitionBy("conv", "part").orderBy("turn", "role", "digest")
    numbered = _in_order(turns).withColumn("number", F.row_number().over(order)).join(of_part, ["conv", "part"])
    own = F.element_at(F.split("edits", " "), F.col("number"))
    one = numbered.select("*", F.posexplode(F.split(own, "")).alias("place", "letter")).where("letter not in ('D', '')")
    inserted = F.col("letter").isin("U", "A")
    role = F.when(F.lower("letter") == "u", "user").when(F.lower("letter") == "a", "assistant").otherwise(F.col("role"))
    return one.select(
        "conv.conv_id", "part", "number", "place", F.when(inserted, "I").when(F.col("letter") == "K", "K").otherwise("R").alias("edit"),
        F.when(~inserted, F.col("turn")).alias("turn"), role.alias("role"), F.when(inserted, "").otherwise(F.col("text")).alias("text"),
    )


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id, turn, role, text``): faults, repair and a digest of the result.

    ``gaps`` are missing turn numbers; ``blank``, ``duplicate`` and
    ``truncated`` count turns by their first fault; ``illegal`` counts
    neighbours whose roles may not follow each other. ``repaired_sha256`` is
    over the repaired turns as ``role:text`` lines, for which a
    conversation's text has to fit one value; :func:`apply_repairs` alone has
    no such limit. Null roles and texts count as empty; turns without a number come first,
    equal numbers in order of role and of a digest of the text; repeated
    rows are duplicates; a null ``conv_id`` is a conversation of its own.
    Other columns are not read.
    """
    plans = plan_repairs(turns)
    line = F.concat("role", F.lit(":"), "text")
    texts = apply_repairs(turns, plans).groupBy(F.col("conv_id").alias("of")).agg(
        F.sort_array(F.collect_list(F.struct("part", "number", "place", line.alias("line")))).alias("lines")
    ).select("of", F.sha2(F.array_join("lines.line", "\n"), 256).alias("digest"))
    return plans.join(texts, F.col("conv_id").eqNullSafe(F.col("of")), "left").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
