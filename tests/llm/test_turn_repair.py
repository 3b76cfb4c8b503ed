"""All turns here are made up for the test."""

import heapq
import random
import re

from clickmill.llm import turn_repair


def cheapest_first(roles, faults):
    """The repair by uniform-cost search over all edits."""
    queue = [(0, "", 0, "")]
    while True:
        cost, audit, i, made = heapq.heappop(queue)
        if i == len(roles) and re.fullmatch("(s?(ua)+)?", made):
            return cost, audit
        steps = [(3, "I", i, r) for r in "ua"]
        if i < len(roles):
            steps.append((4, "D", i + 1, ""))
            if faults[i] not in "bd":
                extra = 3 * (faults[i] == "t")
                steps += [(extra, "K", i + 1, roles[i])] + [(extra + 3, "R", i + 1, r) for r in "ua"]
        for price, letter, j, role in steps:
            if re.fullmatch("s?(ua)*u?", made + role):
                heapq.heappush(queue, (cost + price, audit + letter, j, made + role))


def test_alignments_are_the_cheapest_and_alphabetically_first():
    chance = random.Random(1)
    for _ in range(300):
        n = chance.randint(0, 5)
        roles = "".join(chance.choices("suax", [1, 3, 3, 0.3], k=n))
        faults = "".join(chance.choices("bdt-", [1, 1, 1, 5], k=n))
        assert turn_repair.align(roles, faults) == turn_repair.align_long(roles, faults) == cheapest_first(roles, faults)
    for n in (30, 150):
        for _ in range(60):
            roles = "".join(chance.choices("suax", [1, 9, 9, 0.3], k=n)) if chance.random() < 0.5 else ("ua" * n)[:n]
            faults = "".join(chance.choices("bdt-", [1, 1, 1, 9], k=n))
            assert turn_repair.align(roles, faults) == turn_repair.align_long(roles, faults)


def test_turns_are_repaired_in_place(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "user", "Hello?"), (1, 4, "assistant", "Hi."),
        (2, None, None, None), (2, 3, "assistant", "So it is."), (2, 3, "assistant", "So it is."),
        (None, 0, "user", "One."), (None, 1, "user", "Two."),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, audit string")
    report = {r.conv_id: r for r in turn_repair.repair_report(turns).collect()}
    found = {i: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for i, r in report.items()}
    assert found == {
        1: (1, 0, 1, 0, 1, 4, "KKDK"), 2: (0, 1, 1, 0, 2, 11, "DIKD"), None: (0, 0, 0, 0, 1, 3, "KR"),
    }
    fixed = turn_repair.apply_repairs(turns, turn_repair.plan_repairs(turns)).orderBy("conv_id", "part", "number", "place")
    assert [tuple(r) for r in fixed.select("conv_id", "edit", "turn", "role", "text").collect()] == [
        (None, "K", 0, "user", "One."), (None, "R", 1, "assistant", "Two."),
        (1, "K", 0, "system", "Be kind."), (1, "K", 1, "user", "Hello?"), (1, "K", 4, "assistant", "Hi."),
        (2, "I", None, "user", ""), (2, "K", 3, "assistant", "So it is."),
    ]
    assert turn_repair.repair_report(turns.limit(0)).count() == 0


def test_long_conversations_are_repaired_across_their_parts(spark):
    """A text of an earlier part is a duplicate: it is replaced, and the last turn gets an answer."""
    turns = spark.range(0, 2001).selectExpr(
        "7L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role",
        "if(id = 1500, 'Turn 0.', concat('Turn ', id, '.')) as text",
    )
    row = turn_repair.repair_report(turns).first()
    assert (row.gaps, row.duplicate, row.illegal, row.cost) == (0, 1, 0, 10)
    kept = turn_repair.apply_repairs(turns, turn_repair.plan_repairs(turns))
    assert kept.where("edit = 'K'").count() == len(row.audit) - row.audit.count("D") - row.audit.count("I") - row.audit.count("R")
