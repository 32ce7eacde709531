"""Repair of conversations against a search of all cheap edits, on turns made up for the test."""

import heapq
import random
import re

from crmlens.llm.conversation_repair import cheapest_edits, repair_conversations, repaired_turns

SOUND = re.compile("(s?(ua)+)?")


def all_edits(initials, faults):
    """Cheapest and ASCII-least edits by uniform-cost search over whole strings of edits."""
    queue = [(0, "", 0, "")]
    while queue:
        cost, audit, at, roles = heapq.heappop(queue)
        if at == len(initials) and SOUND.fullmatch(roles):
            return cost, audit
        for role in "ua":
            if len(roles) < len(initials) + 3:
                heapq.heappush(queue, (cost + 3, audit + "I", at, roles + role))
        if at < len(initials):
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, roles))
            if faults[at] not in "bd":
                extra = 3 * (faults[at] == "t")
                heapq.heappush(queue, (cost + extra, audit + "K", at + 1, roles + initials[at]))
                for role in "ua":
                    heapq.heappush(queue, (cost + extra + 3, audit + "R", at + 1, roles + role))


def test_edits_are_the_cheapest_and_first_in_ascii_order():
    draw = random.Random(3)
    for _ in range(400):
        size = draw.randrange(6)
        initials, faults = "".join(draw.choices("suua?a", k=size)), "".join(draw.choices("bdt....", k=size))
        cost, audit = cheapest_edits(initials, faults)
        assert (cost, audit) == all_edits(initials, faults), (initials, faults)
        roles = "".join((role or "?")[0] if role else initials[at] for at, role in repaired_turns(initials, audit))
        assert SOUND.fullmatch(roles)


def test_long_conversations_end():
    draw = random.Random(4)
    initials = "s" + "".join("ua"[(i + (draw.random() < 0.05)) % 2] for i in range(5000))
    cost, audit = cheapest_edits(initials, "".join(draw.choices("bdt......................", k=5001)))
    assert len(audit.replace("I", "")) == 5001 and cost > 0


def test_conversations_with_odd_rows(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello."),
        (2, 5, "user", "Hi?"), (2, 5, "user", "Hi?"), (2, 9, "assistant", "It is \n"), (2, 10, "assistant", "\t"),
        (3, None, None, None), (3, None, "user", "x" * 100_000 + "!"),
        (4, 1, "", ""),
        (5, 2, "assistant", "Yes!"),
        (6, 0, "user", "Yes"), (6, 0, "user", "Yes"), (6, 1, "assistant", "No."),
    ]
    turns = spark.createDataFrame([(*r, "m") for r in rows], "conv_id bigint, turn bigint, role string, text string, mark string")
    found = {r.conv_id: r for r in repair_conversations(turns.repartition(4)).collect()}
    assert tuple(found[1][1:8]) == (0, 0, 0, 0, 0, 0, "KKK")
    assert [tuple(t) for t in found[1].repaired] == [("system", "Be kind."), ("user", "Hi?"), ("assistant", "Hello.")]
    assert tuple(found[2][1:8]) == (3, 1, 1, 1, 2, 11, "KDKD")
    assert tuple(found[3][1:8]) == (0, 1, 0, 0, 1, 7, "DKI")
    assert [t.role for t in found[3].repaired] == ["user", "assistant"] and found[3].repaired[1].text == ""
    assert tuple(found[4][1:8]) == (0, 1, 0, 0, 0, 4, "D") and found[4].repaired == []
    assert tuple(found[5][1:8]) == (0, 0, 0, 0, 0, 3, "IK")
    assert tuple(found[6][1:8]) == (0, 0, 1, 1, 1, 7, "KDK")
    assert repair_conversations(turns.limit(0)).collect() == []
