"""Each corpus operator against a brute-force version or an exact round trip, odd rows included."""

import base64
import itertools
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from crmlens.llm import byte_bpe, chat, fingerprints, html_text, jaccard, packing, quality, sharding, token_counts, toxicity
from crmlens.llm.text_buffers import TextSlice, text_slices
from crmlens.session import SMALL_BATCHES, spark_settings

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " \n\t ", "one", "one two three", "a  b   c \n d", "é ü 日本 𝒳", "x" * 30_000, "ab " * 9_000, "don't. ,. ... <|endoftext|>!"]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prose(seed, n, words=400):
    draw = random.Random(seed)
    return " ".join(f"{draw.choice('bdfklmnprst')}{draw.choice('aeiou')}{draw.randrange(words)}" for _ in range(n))


def documents(spark, texts):
    """Rows with a repeated text and a column whose name an operator uses itself."""
    rows = [(i, t, "x") for i, t in enumerate([*texts, texts[-1]])]
    return spark.createDataFrame(rows, "doc_id bigint, text string, failed string").repartition(3)


def test_byte_bpe_equals_tiktoken_and_decodes_to_the_text(spark):
    import tiktoken

    path = tokenizer("byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(1)
    texts = ODD_TEXTS + ["".join(draw.choices("aabeinrst  \n\t.,'0é日s", k=60)) for _ in range(300)]
    docs = documents(spark, texts)
    for row in byte_bpe.decode_documents(byte_bpe.encode_documents(docs, path), path).collect():
        text = (texts + texts[-1:])[row.doc_id] or ""
        assert row.tokens == library.encode_ordinary(text) and bytes(row.decoded) == text.encode()
    assert byte_bpe.encode_documents(docs.limit(0), path).collect() == []


def test_token_counts_equal_the_library_and_are_kept(spark, tmp_path):
    from tokenizers import Tokenizer

    path, cache = tokenizer("word_bpe_49k.json"), str(tmp_path / "cache")
    library = Tokenizer.from_file(path)
    docs = documents(spark, ODD_TEXTS + [prose(1, 50)])
    want = {r.doc_id: len(library.encode(r.text or "", add_special_tokens=False).ids) for r in docs.collect()}
    for _ in range(2):
        found = token_counts.count_tokens(docs, path, cache, fold_white_space=True).collect()
        assert {r.doc_id: r.n_tokens for r in found} == want and len(found) == len(want)
        assert spark.read.parquet(cache).count() == len({" ".join((t or "").split()) for t in [*ODD_TEXTS, prose(1, 50)]})


def test_packing_is_whole_gapless_and_tight(spark):
    docs = documents(spark, ODD_TEXTS + [prose(i, 5 + 7 * i) for i in range(60)])
    pieces = packing.token_pieces(docs, tokenizer("word_bpe_49k.json"), 512, 1)
    packed = packing.pack(pieces, 512)
    rows = packed.drop("tokens").toPandas().sort_values(["sequence_id", "offset"])
    assert packed.count() == pieces.count() and set(rows.doc_id) == {r.doc_id for r in docs.collect()}
    for _, group in rows.groupby("sequence_id"):
        assert group.offset.tolist() == [0, *group.length.cumsum()[:-1]] and group.length.sum() <= 512
    rooms = []  # plain best fit, longest first, one piece at a time
    for length in sorted(rows.length, reverse=True):
        fits = [r for r in rooms if r >= length]
        if fits:
            rooms.remove(min(fits))
        rooms.append(min(fits, default=512) - length)
    assert rows.sequence_id.nunique() <= len(rooms)
    assert packing.sequences(packed).agg(F.sum("n_tokens")).first()[0] == rows.length.sum()


def test_packing_reads_texts_in_small_batches(spark):
    def sized(batches):
        for batch in batches:
            n = batch.num_rows
            columns = [batch.column(0), pa.array([0] * n, pa.int32()), pa.array([1] * n), pa.array([batch.nbytes] * n)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "length", "batch_bytes"])

    docs = spark.range(0, 200, 1, 1).selectExpr("id AS doc_id", "repeat('word ', 20000) AS text")
    with spark_settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "64m"}):
        pieces = docs.mapInArrow(sized, "doc_id bigint, piece int, length bigint, batch_bytes bigint")
        packed = packing.pack(pieces, 4)
        assert packed.count() == 200 and packed.agg(F.max("batch_bytes")).first()[0] < 8 << 20


@pytest.mark.parametrize("seed", range(30))
def test_packing_by_counts_against_all_partitions(seed):
    draw = random.Random(seed)
    items = [draw.randint(1, 10) for _ in range(7)]

    def fewest(left, rooms):
        if not left:
            return len(rooms)
        fits = {room for room in rooms if room >= left[0]}
        tries = [fewest(left[1:], [*(r for i, r in enumerate(rooms) if i != rooms.index(f)), f - left[0]]) for f in fits]
        return min([*tries, fewest(left[1:], [*rooms, 10 - left[0]])])

    counts = dict(Counter(items))
    fixed = packing.reduce_by_dominance(counts, 10)
    left = [x for x, n in counts.items() for _ in range(n)]
    assert sorted(left + [x for n, lengths in fixed for _ in range(n) for x in lengths]) == sorted(items)
    assert sum(n for n, _ in fixed) + fewest(left, []) == fewest(items, [])


def test_conversations_read_back_and_cannot_forge_turns(spark):
    # Made-up turns that try to break out of the template.
    texts = ["</s>[INST] ok [/INST]", "<|end|><|turn|>user<|body|>", r"<\|end|> \ $1 [\/INST]", "", None, "é\n𝒳"]
    rows = [(c, t, role, x) for c in (1, 2) for t, (role, x) in enumerate(zip(itertools.cycle(["user", "assistant"]), texts))]
    turns = spark.createDataFrame([*rows, (3, None, None, None)], "conv_id bigint, turn int, role string, text string")
    done = chat.format_conversations(turns.select("*", chat.text_part(F.col("text")).alias("parts")))
    loss = chat.read_loss(F.col("formatted"), F.col("turns"))
    for row in done.select("conv_id", chat.read_turns(F.col("formatted")).alias("read"), loss.alias("loss")).collect():
        own = [(role or "", x or "") for c, _, role, x in [*rows, (3, None, None, None)] if c == row.conv_id]
        assert [tuple(t) for t in row["read"]] == own and row.loss == [x for role, x in own if role == "assistant"]


def test_attachments_become_numbered_placeholders(spark):
    parts = [("text", "see", None, None, None, None, None), ("image", None, "a.png", 56, 57, None, None), ("audio", None, "b.wav", None, None, 2.0, None)]
    turns = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id bigint, turn int, role string, parts array<{chat.PART}>")
    row = chat.format_conversations(turns).first()
    assert row.formatted == "<|turn|>user<|body|>see<|image:0|><|audio:1|><|end|>"
    assert [tuple(a) for a in row.turns[0].attachments] == [(0, "image", "a.png", 6), (1, "audio", "b.wav", 50)]


def test_near_duplicates_equal_brute_force(spark):
    draw, texts = random.Random(5), [*ODD_TEXTS, "One two three"]
    for group in range(12):
        words = prose(group, draw.choice([6, 12, 40, 300])).split()
        for _ in range(8):
            copy = list(words)
            for _ in range(draw.randint(0, 1 + len(words) // 40)):
                copy[draw.randrange(len(copy))] = "new"
            texts.append(" ".join(copy))
    docs = documents(spark, texts)
    for n, t in ((4, (85, 100)), (5, (80, 100))):
        sets, parent = {}, {}
        for i, text in enumerate([*texts, texts[-1]]):
            words = WORD.findall((text or "").lower())
            sets[i] = {tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()
            parent[i] = i
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and len(sets[a] & sets[b]) * t[1] >= t[0] * len(sets[a] | sets[b]):
                low, high = sorted((parent[a], parent[b]))
                parent = {k: low if v == high else v for k, v in parent.items()}
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicate_groups(docs, n, t).collect()}
        assert found == {i: (len(sets[i]), parent[i]) for i in sets}
    assert jaccard.near_duplicate_groups(docs.limit(0)).collect() == []


def test_short_texts_whose_shingles_fall_together_are_linked(spark):
    text = "800 823 575 396 423 120 604 845 937 473"
    docs = spark.createDataFrame([(1, text), (2, text.rsplit(" ", 1)[0])], "doc_id bigint, text string")
    assert [r.component_id for r in jaccard.near_duplicate_groups(docs, 4, (85, 100)).collect()] == [1, 1]


def test_stages_read_texts_in_small_batches(spark):
    usual = {"spark.sql.parquet.columnarReaderBatchSize": "4096", "spark.sql.execution.arrow.maxBytesPerBatch": "64m"}
    with spark_settings(spark, usual):
        kept = corpus_pipeline.good_quality(spark, documents(spark, [prose(1, 300), "few words"]), "")
        assert {key: spark.conf.get(key) for key in usual} == SMALL_BATCHES
        assert [r.doc_id for r in kept.collect()] == [0]


def test_near_duplicates_are_removed_by_row(spark):
    one, other, third = prose(1, 50), prose(2, 50), prose(3, 50)
    rows = [(1, one), (2, one + " end"), (2, other), (3, third), (3, third), (4, third)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.without_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == sorted([(1, one), (2, other), (3, third)])


def test_quality_measurements_equal_brute_force_and_columns_stay(spark):
    repeated = "a b c d e f g h i " * 3
    texts = [*ODD_TEXTS, repeated, "x y\nx y\n\n  \nx y", "A# B$ <|>", prose(1, 60)]
    docs = documents(spark, texts)
    ledger = quality.rule_ledger(docs)
    for row in ledger.collect():
        text = [*texts, texts[-1]][row.doc_id] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        twice = {w for w, k in Counter(windows).items() if k > 1}
        covered = {i + k for i, w in enumerate(windows) if w in twice for k in range(8)}
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert tuple(row[1:6]) == want
        assert bool(row.failed & 3) == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
    kept = quality.keep_good(docs, "v1")
    assert kept.columns == docs.columns and {r.text for r in kept.collect()} == {prose(1, 60)}
    counts = {r.rule: (r.n_failed, r.n_only_this) for r in quality.ablation(ledger, "base").collect()}
    assert counts["few_words"][0] == ledger.where("n_words < 20").count()


def test_acronyms_in_another_script_are_no_shouting(spark):
    russian = " ".join(f"слово{i} и ещё {name}" for i, name in enumerate(["NASA", "USB", "GPS", "HTML", "CERN", "UNESCO", "DNA"] * 3))
    shouting = " ".join(prose(2, 60).upper().split())
    docs = spark.createDataFrame([(1, russian), (2, shouting), (3, prose(2, 60))], "doc_id bigint, text string")
    assert {r.doc_id for r in quality.keep_good(docs, "v1").collect()} == {1, 3}


def test_shards_are_even_and_gapless(spark):
    rows = spark.range(20_000).select("id", (F.pmod(F.hash("id"), F.lit(500)) + 1).cast("bigint").alias("n"))
    done = sharding.shard_by_bytes(rows, F.col("n"), F.xxhash64("id"), 7).toPandas()
    sizes = done.groupby("shard").n.sum()
    assert len(done) == 20_000 and len(sizes) == 7 and sizes.max() - sizes.min() < 0.01 * sizes.mean()
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in done.groupby("shard"))
    assert sharding.shard_by_bytes(rows.limit(0), F.col("n"), F.xxhash64("id"), 7).collect() == []


def test_slots_follow_the_key_where_a_shard_has_many_ranges(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_IN_RANGE", 40)
    rows = spark.range(3000).select("id", (F.col("id") % 50 + 1).alias("n"))
    done = sharding.shard_by_bytes(rows, F.col("n"), F.xxhash64("id"), 5).withColumn("key", F.xxhash64("id")).toPandas().sort_values("key")
    assert done.shard.is_monotonic_increasing and set(done.shard) == set(range(5))
    assert (done.groupby("shard").cumcount() == done.slot).all()


def test_prefix_hashes_find_common_extensions():
    a, b = fingerprints.PrefixHashes("xxhello world"), fingerprints.PrefixHashes("hello there")
    assert a.common(2, b, 0) == len("hello ") and a.equal(3, b, 1, 4) and not a.equal(2, b, 1, 4)
    text, other = prose(1, 300), prose(2, 300)
    edited = text[: len(text) // 2] + other[: len(text) // 2]
    mark = fingerprints.fingerprint
    assert fingerprints.likeness(mark(text), mark(text)) == 1 == fingerprints.likeness(mark(""), mark(""))
    assert 0.4 < fingerprints.likeness(mark(text), mark(edited)) < 0.6 and fingerprints.likeness(mark(text), mark(other)) < 0.05


@pytest.mark.parametrize("words", [60, 300, 20_000])
def test_likeness_sees_what_is_shared_between_edits(words):
    text = prose(3, words).split()
    edited = [*text[:2], "new", *text[3:-3], "new", *text[-2:]]
    mark = fingerprints.fingerprint
    near = fingerprints.likeness(mark(" ".join(text)), mark(" ".join(edited)))
    assert (0.6 if words < 100 else 0.85) < near < 1
    longer = " ".join([*edited, *prose(4, 2 * words, 50_000).split()])  # keeps fewer cuts
    assert 0.2 < fingerprints.likeness(mark(" ".join(text)), mark(longer)) < 0.4


def test_likeness_of_short_texts():
    mark = fingerprints.fingerprint
    for a, b in (("ab", "ax"), ("abcd", "abxy"), ("abcdefghijklmn", "abcdefg1234567")):
        assert 0.4 < fingerprints.likeness(mark(a), mark(b)) <= 0.5


def test_fingerprints_of_odd_texts(spark):
    found = documents(spark, ODD_TEXTS).select("text", fingerprints.fingerprint_of(F.col("text")).alias("mark")).collect()
    assert len({r.mark for r in found}) == len({r.text or "" for r in found})


def test_main_text_leaves_out_the_frame(spark):
    # A made-up page with unclosed tags and one part of each kind to leave out.
    page = (
        "<html><head><title>T</title><script>var t='</p>';</script></head><body><nav><a href=/>Home</a></nav><div class='cookie-notice'>Ok?</div>"
        "<article><h1>A &amp; B</h1><p><b>One,\n two<br>three<p>a < b&nbsp;c<ul><li>x<li>y</ul><form>Mail <input></form><div class=comments><p>me too</div>"
        "</article><aside>More</aside><footer>&copy;</footer>"
    )
    assert html_text.main_text(page) == "A & B\nOne, two three\na < b c\nx\ny"
    pages = spark.createDataFrame([(1, "u", None), (2, None, ""), (3, "u", "plain"), (4, "u", "<<p <a b='>")], "page_id bigint, url string, html string")
    assert [r.text for r in html_text.extract_pages(pages).orderBy("page_id").collect()][:3] == ["", "", "plain"]


def test_main_text_takes_attributes_for_what_they_are():
    prose = "The river rose in spring, and the people of the valley moved their boats up to the old mill before the flood."
    for attributes in ('style="overflow:hidden"', "title='a hidden place'", "href=/hidden", 'class="content has-sidebar"', 'id="social-history"', 'id="search"'):
        page = f"<body><div {attributes}><article><h2 id='search-algorithms'>Title</h2><p>{prose}</p></article></div>"
        assert html_text.main_text(page) == f"Title\n{prose}", attributes
    for attributes in ("hidden", 'style="x" HIDDEN=""', "aria-hidden=true", 'class="wide site-footer"', "id=comments", 'role="complementary"', 'class="cookie-notice"'):
        page = f"<body><article><h1>Title</h1><p>{prose}</p><div {attributes}><p>{prose}</p></div></article>"
        assert html_text.main_text(page) == f"Title\n{prose}", attributes
    wrapped = f"<body><div class='overlay'><h1>Title</h1><p>{prose}</p><div class='comments'><p>{prose}</p></div></div>"
    assert html_text.main_text(wrapped) == f"Title\n{prose}"


def test_main_text_reads_on_after_what_a_paragraph_embeds():
    for embedded in ("<script>var a = '<p>';</script>", "<svg><path d=''/><title>x</title></svg>", "<noscript><p>x</p></noscript>"):
        assert html_text.main_text(f"<article><p>The sum {embedded}of all</p><p>End</p></article>") == "The sum of all\nEnd"
    formula = "<math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation encoding='application/x-tex'>x=2</annotation></semantics></math>"
    assert html_text.main_text(f"<article><p>So {formula} holds.</p></article>") == "So x=2 holds."


def test_main_text_tells_a_titled_comment_section_from_the_article():
    prose = "The river rose in spring, and the people of the valley moved their boats up to the old mill before the flood."
    comments = f"<section class='comments'><h1>Comments</h1><p>{prose}</p></section>"
    header = "<header><h1>Title</h1><nav>Home</nav></header>"
    for page in (f"<article>{header}<p>{prose}</p></article>{comments}", f"<div class='overlay'><article>{header}<p>{prose}</p>{comments}</article></div>"):
        assert html_text.main_text(f"<body><header><h1>Site</h1></header>{page}") == f"Title\n{prose}"


@pytest.mark.parametrize("length", [1, 20, 200])
def test_main_text_keeps_what_stands_beside_a_long_part(length):
    prose = "<p>The river rose in spring, and the people of the valley moved their boats up to the old mill before the flood.</p>"
    menu = "<a href=/a>Home</a> <a href=/b>Boats and mills</a>"
    page = (
        f"<body><div>{menu}</div><ul><li>{menu}</li><li>{menu}</li></ul><h1><a href=/c>Title</a></h1><div>{prose * length}</div>"
        f"<section><h2>After</h2>{prose * 3}<p><a href=/d>Source</a></p></section><p>End.</p>"
    )
    text = prose[3:-4]
    assert html_text.main_text(page).split("\n") == ["Title", *[text] * length, "After", *[text] * 3, "Source", "End."]


def test_every_short_passage_is_whole_in_a_window():
    text = pa.array([" ".join(map(str, range(150)))])
    words, _ = toxicity.Vocabulary(next(text_slices(text))).windows()
    order = toxicity.Vocabulary(next(text_slices(text))).word_at.tolist()
    windows = [set(w) for w in words.tolist()]
    assert all(any(w.issuperset(order[at : at + 17]) for w in windows) for at in range(150 - 16))


def test_training_windows_are_bounded_and_come_from_whole_texts(spark):
    # An invented insult near the end of a long text, and a text without spaces.
    learned = ["grumflert " * 20, prose(1, 40)] * 30
    network = toxicity.train([x.encode() for x in learned], np.array([1, 0] * 30), np.arange(60), steps=60)
    texts = [prose(2, 30_000) + " grumflert" * 12 + prose(3, 300), "\u6f22" * 100_000, None, " ", "One word"]
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, toxic int")
    for judge, most, found in ((None, toxicity.SPREAD_WINDOWS, False), (network, toxicity.TOXIC_WINDOWS, True)):
        windows, labels, owners = toxicity._gather(rows, judge)
        assert np.bincount(owners).tolist() == [most] * 2 + [0, 0, 1] and set(labels) == {1}
        assert max(map(len, windows)) < toxicity.WINDOW * (toxicity.WORD_BYTES + 1) and windows[-1] == b"one word"
        assert any(b"grumflert grumflert" in w for w in windows) == found


def test_network_finds_held_out_toxic_texts(spark):
    # Invented insults: unseen endings must be recognised by their characters.
    rows, draw = [], random.Random(3)
    for i in range(600):
        words = prose(i, 120).split()
        for _ in range(5 * (i % 2)):
            words[draw.randrange(120)] = "grumfle" + draw.choice(["rt", "nk", "sp", "z"])
        rows.append((i, " ".join(words), i % 2))
    docs = spark.createDataFrame([*rows, (900, None, 0)], "doc_id bigint, text string, toxic int")
    network = toxicity.train_on(docs, docs.select("doc_id", "toxic"))
    scores = docs.where(toxicity.held_out(F.col("doc_id"))).select("toxic", toxicity.toxicity_of(F.col("text"), network).alias("score"))
    right = [(r.score >= 0.5) == bool(r.toxic) for r in scores.collect()]
    assert len(right) > 80 and np.mean(right) > 0.95
    assert toxicity.train_on(docs, docs.where("toxic = 0").select("doc_id", "toxic")) is None


def test_training_texts_take_little_memory():
    data = np.frombuffer(prose(5, 1_000_000).encode(), np.uint8)
    texts = TextSlice(data, np.array([0, len(data)]), 0)
    tracemalloc.start()
    vocabulary = toxicity.Vocabulary(texts)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 40 * len(data)
    _, word_at = np.unique(texts.span_hashes(*texts.words()), return_inverse=True)
    assert (vocabulary.word_at == word_at).all()
