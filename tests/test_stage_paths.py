"""Common stage sequences against every sequence of every path, counted one by one."""

from collections import Counter, defaultdict
from itertools import combinations, groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st

from crmlens.plans import stage_paths
from crmlens.sources.tables import read_table


def held(path, longest):
    return {p for n in range(1, longest + 1) for p in combinations(path, n)}


@given(st.text("abc", max_size=14), st.integers(1, 4))
def test_a_shortened_path_holds_the_same_patterns(path, longest):
    kept = [path[i] for i in stage_paths.needed(list(path), longest)]
    assert held(kept, longest) == held(path, longest)


def test_a_very_long_path_gets_short():
    assert len(stage_paths.needed(list("abcdc" * 20_000), 6)) < 60


def test_pieces_of_a_deal_keep_stages_apart(spark):
    """A made-up deal moved back and forth 30,000 times, and others that share one way, in one task and in many."""
    stages = spark.createDataFrame([(s, f"DEAL_STAGE_{s}", 11, s, n) for n, s in ((20, "a"), (50, "b"), (100, "c"))], "id string, entity_id string, category_id long, status_id string, sort long").withColumnRenamed("id", "name").selectExpr("sort AS id", "*")
    ways = {1: "ab" * 15_000 + "c", **{n: "aabbc" for n in range(2, 20)}, 20: "ba", 21: "x"}
    deals = spark.createDataFrame([(n, 11, way[-1]) for n, way in ways.items()], "id long, category_id long, stage_id string")
    rows = [(n, i, s) for n, way in ways.items() for i, s in enumerate(way)]
    moves = spark.createDataFrame(rows, "owner_id long, id long, stage_id string").selectExpr("*", "CAST(timestamp_seconds(id DIV 3) AS timestamp_ntz) AS created_time")
    found = {r.path: (r.length, r.deals, r.won) for r in stage_paths.common_paths(stages, deals, moves.unionByName(moves), percent=10).collect()}
    assert found == {"a > b": (2, 19, 19), "a > c": (2, 19, 19), "b > c": (2, 19, 19), "a > b > c": (3, 19, 19), "b > a": (2, 2, 1)}


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_patterns_equal_the_plain_count(spark, request, folder):
    tables = [read_table(spark, request.getfixturevalue(folder), name) for name in ("crm_stages", "deals", "stage_history")]
    stages, deals, moves = (table.collect() for table in tables)
    sorts = {s.status_id: s.sort for s in stages if s.category_id == 11 and (s.entity_id or "").startswith("DEAL") and s.entity_id[5:10] == "STAGE"}
    own = {d.id: sorts.get(d.stage_id) == 100 for d in deals if d.category_id == 11}
    times = defaultdict(set)
    for m in moves:
        if m.created_time and m.owner_id in own and m.stage_id in sorts:
            times[m.owner_id].add((m.created_time, m.id, m.stage_id))
    held_by, won = Counter(), Counter()
    paths = {deal: [stage for stage, _ in groupby(stage for _, _, stage in sorted(path))] for deal, path in times.items()}
    for deal in sorted(paths, key=lambda deal: len(paths[deal])):
        if len(paths[deal]) <= 20:
            patterns = held(paths[deal], 6)
        else:  # too long to list its sequences; those of the other deals are looked up in it
            patterns = [p for p in held_by if (left := iter(paths[deal])) and all(stage in left for stage in p)]
        for pattern in patterns:
            held_by[pattern] += 1
            won[pattern] += own[deal]
    want = {" > ".join(p): (len(p), n, won[p]) for p, n in held_by.items() if len(p) > 1 and n * 100 >= 5 * len(times)}
    found = {r.path: (r.length, r.deals, r.won) for r in stage_paths.common_paths(*tables).collect()}
    assert found == want


def test_empty_tables(spark, tiny):
    tables = [read_table(spark, tiny, name).limit(0) for name in ("crm_stages", "deals", "stage_history")]
    assert stage_paths.common_paths(*tables).collect() == []
