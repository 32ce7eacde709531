"""Spelling variants against a comparison of every two words, on words made up for the test."""

import random

from crmlens.llm.spelling import count_words, disjoint_pair, spelling_variants


def near(word, letters):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    found = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
    return (found | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def plain(counts):
    letters, found = sorted(set("".join(counts))), {}
    for word, n in counts.items():
        close = sorted(near(word, letters) & counts.keys(), key=lambda w: (-counts[w], w))
        usual = close and counts[close[0]] >= 5 * n
        found[word] = (close[0] if usual else None, n, len(close), counts[close[0]] if usual else None)
    for word in counts:
        root = word
        while found[root][0]:
            root = found[root][0]
        form, *rest = found[word]
        yield word, form, root, *rest


def test_pivots_are_the_rarest_disjoint_pair():
    draw = random.Random(1)
    for _ in range(300):
        grams = [(at, draw.randrange(9)) for at in sorted(draw.sample(range(8), draw.randrange(3, 8)))]
        counts = dict(grams)
        a, b = disjoint_pair(grams)
        assert b - a >= 2
        assert counts[a] + counts[b] == min(counts[x] + counts[y] for x in counts for y in counts if y - x >= 2)


def test_variants_equal_a_comparison_of_all_words(spark):
    draw = random.Random(2)
    letters = "abcé÷"
    words = {"".join(draw.choices(letters, k=draw.randrange(6, 9))) for _ in range(700)} | {"aaaaaa", "aaaaaaa", "aaaaaab"}
    words |= {w[:i] + draw.choice(letters) + w[i + draw.randrange(2) :] for w in list(words) for i in (0, 3, len(w))}
    counts = {w: 5 * 5 ** draw.randrange(6) + draw.randrange(3) for w in words if len(w) >= 6}
    rows = spark.createDataFrame(list(counts.items()), "word string, n bigint").repartition(3)
    found = sorted(map(tuple, spelling_variants(rows).collect()))
    assert found == sorted(plain(counts))
    assert len({r[2] for r in found}) < len(found) and any(r[1] and r[1] != r[2] for r in found)
    assert spelling_variants(rows.limit(0)).collect() == []


def test_words_are_counted_over_whole_texts(spark):
    texts = [None, "", "Banana BANANA-banana2banana", "É bananas " * 5_000, "ÉTUDES études Études " * 5, "short words", "x" * 100_000]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    want = {"banana": 4, "bananas": 5_000, "Études": 10, "études": 5, "x" * 100_000: 1}  # É stays as it is
    assert {r.word: r.n for r in count_words(docs, rarest=1).collect()} == want
    assert {r.word for r in count_words(docs).collect()} == {"bananas", "Études", "études"}
