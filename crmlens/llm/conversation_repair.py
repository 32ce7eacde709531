"""Repair of broken conversations with the fewest, cheapest edits.

A sound conversation is an optional system turn, then user and assistant turns
by turns, or nothing at all.  Turns may be kept, deleted, given another role, or
inserted without text; turns that are blank or repeat an earlier one must go.

The edits are found by iterative-deepening A*: a depth-first search tries the
edits of a turn in the ASCII order of their initials and gives up where the cost
so far and the least cost of the rest exceed a bound; the bound then rises to
the smallest cost that exceeded it.  A state is the next turn and the role
before it.  A table keeps, for each state that failed, the least cost found for
the rest, so it fails at once when it is met again.  The first path that ends
soundly is the cheapest, and of the cheapest the first in ASCII order.

The search gets two characters per turn, not the texts.  A repaired conversation
is one value, so one task joins its turns.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.window import Window

WHITE_SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = ".!?"

DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3
#: Initials that may follow that of the turn before ("" at the start); the last is the role of a new or changed turn.
FOLLOWING = {"": "su", "s": "u", "u": "a", "a": "u"}
SOUND_ENDS = ("", "a")
SOUND_PAIRS = ("su", "ua", "au")
ROLES = {"u": "user", "a": "assistant"}
#: Second character of a turn's mark.
BLANK, DUPLICATE, TRUNCATED, SOUND = "b", "d", "t", "."

State = tuple[int, str]


def least_costs(initials: str, faults: str) -> list[int]:
    """Per turn, a cost that repairing it and all later turns takes at least.

    Turns that must go and truncated turns have their own cost.  Two neighbours
    that may not follow each other take an edit of one of them or between them;
    pairs without a common turn take separate ones.
    """
    costs, own = [0] * (len(initials) + 1), 0
    following, here, beyond = "", 0, 0  # the next turn that may stay; cost of the pairs from it on, and from the one after
    for i in range(len(initials) - 1, -1, -1):
        if faults[i] in (BLANK, DUPLICATE):
            own += DELETE_COST
        else:
            truncated = faults[i] == TRUNCATED
            own += TRUNCATED_COST * truncated
            edit = DELETE_COST - TRUNCATED_COST if truncated else REROLE_COST
            least = here if initials[i] in "sua" else here + edit
            if following and initials[i] + following[0] not in SOUND_PAIRS:
                edit = min(edit, DELETE_COST - TRUNCATED_COST if following[1] == TRUNCATED else REROLE_COST)
                least = max(least, beyond + edit)
            following, here, beyond = initials[i] + faults[i], least, here
        costs[i] = own + here
    return costs


def cheapest_edits(initials: str, faults: str) -> tuple[int, str]:
    """Cost and initials of the edits: Delete, Insert, Keep or Rerole."""
    size, costs = len(initials), least_costs(initials, faults)
    failed: dict[State, int] = {}

    def least(state: State) -> int:
        return failed.get(state, costs[state[0]])

    def edits(state: State) -> Iterator[tuple[str, int, State]]:
        at, before = state
        allowed = FOLLOWING[before]
        if at < size:
            yield "D", DELETE_COST, (at + 1, before)
        yield "I", INSERT_COST, (at, allowed[-1])
        if at < size and faults[at] not in (BLANK, DUPLICATE):
            extra = TRUNCATED_COST if faults[at] == TRUNCATED else 0
            if initials[at] in allowed:
                yield "K", extra, (at + 1, initials[at])
            yield "R", REROLE_COST + extra, (at + 1, allowed[-1])

    start = (0, "")
    while True:
        bound = least(start)
        path, done = [(start, bound, edits(start))], []
        while path:
            state, left, untried = path[-1]
            if state[0] == size and state[1] in SOUND_ENDS:
                return bound, "".join(done)
            for edit, cost, reached in untried:
                if cost + least(reached) <= left:
                    path.append((reached, left - cost, edits(reached)))
                    done.append(edit)
                    break
            else:
                failed[state] = min(cost + least(reached) for _, cost, reached in edits(state))
                path.pop()
                del done[-1:]


def repaired_turns(initials: str, audit: str) -> list[tuple[int | None, str | None]]:
    """What the edits leave: position of each turn (null if new) and its role (null if kept)."""
    turns, at, before = [], 0, ""
    for edit in audit:
        if edit != "D":
            before = initials[at] if edit == "K" else FOLLOWING[before][-1]
            turns.append((None if edit == "I" else at, None if edit == "K" else ROLES[before]))
        at += edit != "I"
    return turns


COUNTS = ("blank", "duplicate", "truncated", "illegal", "cost")
REPAIRS = pa.struct(
    [(name, pa.int64()) for name in COUNTS]
    + [("audit", pa.string()), ("turns", pa.list_(pa.struct([("at", pa.int32()), ("role", pa.string())])))]
)


@F.arrow_udf(from_arrow_type(REPAIRS))
def _repairs(marks: pa.Array) -> pa.Array:
    found = []
    for mark in marks.to_pylist():
        initials, faults = mark[::2], mark[1::2]
        cost, audit = cheapest_edits(initials, faults)
        found.append(
            {
                "blank": faults.count(BLANK),
                "duplicate": faults.count(DUPLICATE),
                "truncated": faults.count(TRUNCATED),
                "illegal": sum(a + b not in SOUND_PAIRS for a, b in zip(initials, initials[1:])),
                "cost": cost,
                "audit": audit,
                "turns": [{"at": at, "role": role} for at, role in repaired_turns(initials, audit)],
            }
        )
    return pa.array(found, REPAIRS)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conv_id of ``turns`` (conv_id, turn, role, text; other columns are ignored).

    * gaps: turn numbers missing between the lowest and the highest
    * blank, duplicate, truncated: turns by their first fault; a duplicate has
      the role and text of an earlier turn, a truncated one doesn't end a sentence
    * illegal: neighbours whose roles may not follow each other
    * cost, audit: the cheapest edits' cost, and their initials in order
    * repaired: the turns that they leave, array<struct<role, text>>

    Turns are taken by number, null first, then by role and text.  A null role or
    text counts as one space, so such a turn is blank or has no valid role.
    """
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")
    ).repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    initial, last = F.substring("role", 1, 1), F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    fault = (
        F.when(last == "", BLANK)
        .when(F.col("nth") > 1, DUPLICATE)
        .when(~last.isin(*SENTENCE_ENDS), TRUNCATED)
        .otherwise(SOUND)
    )
    mark = F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("?"), fault)
    whole = (
        rows.withColumn("nth", F.row_number().over(same))
        .withColumn("mark", mark)
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text", "nth", "mark"))).alias("turns"))
    )
    numbers = F.array_compact("turns.turn")
    gaps = F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers))
    done = whole.withColumn("done", _repairs(F.array_join("turns.mark", "")))
    original = lambda kept: F.get("turns", kept["at"])
    return done.select(
        "conv_id",
        F.coalesce(gaps, F.lit(0)).cast("bigint").alias("gaps"),
        *[f"done.{name}" for name in (*COUNTS, "audit")],
        F.transform(
            "done.turns",
            lambda kept: F.struct(
                F.coalesce(kept["role"], original(kept)["role"]).alias("role"),
                F.coalesce(original(kept)["text"], F.lit("")).alias("text"),
            ),
        ).alias("repaired"),
    )
