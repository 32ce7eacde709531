"""Near-duplicate joins against a comparison of all pairs, on texts made up for the test."""

import itertools
import random

import numpy as np
import pytest

from crmlens.llm import jaccard, minhash, shingles
from crmlens.llm.text_buffers import mix


def edited(draw, words, edits):
    copy = list(words)
    for _ in range(edits):
        copy[draw.randrange(len(copy))] = f"new{draw.randrange(10**6)}"
    return copy


def corpus():
    draw, texts = random.Random(7), [None, "", " \t", "one", "One", "a b c", "A b\nc"]
    for size in (8, 15, 40, 120, 900):
        for _ in range(4):
            words = [f"w{draw.randrange(10**6)}" for _ in range(size)]
            texts += [" ".join(edited(draw, words, draw.randrange(2 + size // 25))) for _ in range(8)]
    passage = " ".join(f"p{i}" for i in range(80))
    return texts + [f"{passage} " + " ".join(f"x{draw.randrange(10**6)}" for _ in range(60)) for _ in range(40)]


def groups(texts, n, t):
    sets, parent = [], list(range(len(texts)))
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1))} if words else set())
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and len(sets[a] & sets[b]) * 100 >= t * len(sets[a] | sets[b]) and parent[a] != parent[b]:
            low, high = sorted((parent[a], parent[b]))
            parent = [low if v == high else v for v in parent]
    return {i: (len(s), p) for i, (s, p) in enumerate(zip(sets, parent, strict=True))}


@pytest.mark.parametrize("tile_size", [shingles.TILE_SIZE, 3_000])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, tile_size):
    """Clusters that fill one tile, and clusters dealt over several."""
    monkeypatch.setattr(shingles, "TILE_SIZE", tile_size)
    texts = corpus()
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, key int").repartition(3)
    found = minhash.near_copies(docs, n=4).collect()
    want = groups(texts, 4, 80)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    if tile_size < shingles.SET_COST * 20:
        assert {r.doc_id: tuple(r)[1:] for r in jaccard.near_duplicate_groups(docs, 4, (80, 100)).collect()} == want


def test_sets_that_must_meet_on_two_keys_are_grouped_alike(spark, monkeypatch):
    monkeypatch.setattr(shingles, "CLUSTER_SETS", 1)
    texts = corpus()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    want = groups(texts, 4, 80)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in minhash.near_copies(docs, n=4).collect()} == want
    assert {r.doc_id: tuple(r)[1:] for r in jaccard.near_duplicate_groups(docs, 4, (80, 100)).collect()} == want


def test_common_passages_do_not_chain_a_corpus_to_one_cluster(spark):
    """Made-up texts, each of two passages out of 40 and words of its own."""
    draw = random.Random(3)
    passages = [" ".join(f"p{k}w{i}" for i in range(50)) for k in range(40)]
    own = lambda: " ".join(f"x{draw.randrange(10**9)}" for _ in range(100))
    texts = spark.createDataFrame([(f"{own()} {' '.join(draw.sample(passages, 2))}",) for _ in range(1500)], "text string")
    sizes = [r["count"] for r in minhash._clusters(texts, 4, True, shingles.Threshold(80, 100)).groupBy("cluster").count().collect()]
    assert max(sizes, default=0) < 300


def test_an_empty_table_has_no_groups(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert minhash.near_copies(docs).collect() == []
    with pytest.raises(ValueError):
        minhash.near_copies(docs, similarity=(1, 2))


def test_registers_estimate_the_similarity():
    hashes = lambda a, b: np.sort(mix(np.arange(a, b, dtype=np.uint64)))
    for size, shared in ((20_000, 15_000), (3_000, 2_900), (500, 0)):
        one, other = hashes(0, size), hashes(size - shared, 2 * size - shared)
        found, filled = minhash.estimates(minhash.registers(one)[None], minhash.registers(other), np.array([size]), size)
        assert abs(found[0] - shared / (2 * size - shared)) < 4 * np.sqrt(0.25 / filled[0])


def test_registers_agree_by_chance_as_often_as_computed():
    draw, agree, rounds = np.random.default_rng(1), 0, 4_000
    for _ in range(rounds):
        a, b = (minhash.registers(np.sort(draw.integers(0, 2**64, 2_000, np.uint64))) for _ in range(2))
        agree += int((a == b).sum())
    expected = rounds * minhash.BUCKETS * minhash.chance_agreement(2_000.0, 2_000.0)
    assert abs(agree - expected) < 0.25 * expected


def test_keys_are_counted_over_tasks_without_a_row_for_each(spark, monkeypatch):
    monkeypatch.setattr(shingles, "KEYS_AT_ONCE", 500)
    draw = np.random.default_rng(5)
    keys = mix(draw.integers(0, 4_000, 6_000, np.uint64)).view(np.int64)
    table = spark.createDataFrame([(int(k),) for k in keys], "key bigint").repartition(3)
    found = shingles.repeated_keys(table, lambda batches: batches)
    values, counts = np.unique(keys, return_counts=True)
    assert {r.key: r.n for r in found.collect()} == {int(k): int(n) for k, n in zip(values, counts, strict=True) if n > 1}


def test_shuffle_files_are_removed_on_the_way(spark):
    files = lambda: spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().size()
    texts = [(i, " ".join(f"w{j + i % 3}" for j in range(40))) for i in range(30)]
    docs, before = spark.createDataFrame(texts, "doc_id bigint, text string").repartition(3), files()
    found = jaccard.near_duplicate_groups(docs)
    assert files() - before < 20
    assert found.count() == 30


def test_a_large_group_of_near_copies_meets_on_few_keys(spark, monkeypatch):
    """Made-up near copies: the second meeting has no more rows than a few for each key of a set."""
    met, meeting = [], shingles._meeting
    monkeypatch.setattr(shingles, "_meeting", lambda rows: met.append(rows.count()) or meeting(rows))
    draw = random.Random(9)
    words = [f"w{i}" for i in range(300)]
    texts = spark.createDataFrame([(" ".join(edited(draw, words, 1 + i % 3)),) for i in range(700)], "text string")
    found = minhash._clusters(texts, 4, True, shingles.Threshold(80, 100))
    assert found.groupBy("cluster").count().collect()[0]["count"] == 700
    assert len(met) > 1 and max(met[1:]) < 1.5 * met[0]
