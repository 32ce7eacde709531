"""Toxicity scores from a small recurrent network, trained and run in numpy.

A word enters the network as the sum of a vector for the whole word and the
mean of vectors for its character trigrams, both found by hash, so that unseen
words built like known ones are understood.  A gated recurrent unit reads each
window of words in both directions, attention weighs the words, and a logistic
output scores the window.  A window starts at every 16th word of a text, half a
window apart, so that any passage of up to 17 words is seen whole; the text's
score is the highest.  Runs without white space of more than 48 bytes are read
as several words, so texts in scripts without spaces have windows too.

Labels exist for documents, not windows.  Training therefore takes, for each
document, the window that the network finds most toxic so far.  Long documents
have too many windows to gather.  A first network, learned from windows spread
over each text, scores them all where the texts are, and the final one learns
from the most toxic of each document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmlens.llm.text_buffers import SLICE_BYTES, TextSlice, mix, text_slices
from crmlens.session import checkpoint_root

WINDOW, STRIDE = 32, 16
#: Bytes of a word at most; with WINDOW this bounds the size of a window.
WORD_BYTES = 48
BUCKETS, WIDTH, HIDDEN = 1 << 13, 12, 8
#: Labelled documents of either class that the network learns from, at most,
#: and windows of each that are gathered: spread over the text, then the most toxic.
TRAINING_DOCS, SPREAD_WINDOWS, TOXIC_WINDOWS = 2000, 24, 16
TRAINING_TASKS = 32
BATCH, STEPS, RATE, SEED = 96, 500, 0.01, 7


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.tanh(x * 0.5) * 0.5 + 0.5


def _words(texts: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words; long ones are cut into several."""
    starts, ends = texts.words()
    each = -(-(ends - starts) // WORD_BYTES)
    nth = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
    starts = np.repeat(starts, each) + nth * WORD_BYTES
    return starts, np.minimum(starts + WORD_BYTES, np.repeat(ends, each))


def _word_hashes(texts: TextSlice, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the words, found piece by piece, as hashing takes some fifty bytes of memory for each of the text."""
    found = np.empty(len(starts), np.uint64)
    pieces = np.searchsorted(starts, np.arange(0, len(texts.data) + SLICE_BYTES, SLICE_BYTES))
    for first, last in zip(pieces[:-1], pieces[1:], strict=True):
        if first < last:
            begin, end = starts[first], ends[last - 1]
            piece = TextSlice(texts.data[begin:end], np.array([0, end - begin]), 0)
            found[first:last] = piece.span_hashes(starts[first:last] - begin, ends[first:last] - begin)
    return found


class Vocabulary:
    """The distinct words of a slice: hash buckets of each word and of its character trigrams."""

    def __init__(self, texts: TextSlice):
        starts, ends = _words(texts)
        self.bounds = texts.bounds(starts)
        hashes = _word_hashes(texts, starts, ends)
        _, first, self.word_at = np.unique(hashes, return_index=True, return_inverse=True)
        self.word = (hashes[first] % np.uint64(BUCKETS)).astype(np.int64)
        # Trigrams start one byte before the word (a separator: 0) and end one after it.
        sizes = ends[first] - starts[first]
        self.offsets = np.concatenate([[0], np.cumsum(sizes)])
        inner = np.arange(self.offsets[-1]) - np.repeat(self.offsets[:-1], sizes)
        at = inner + np.repeat(starts[first], sizes)
        data = np.pad(texts.data, 1)
        before = np.where(inner == 0, 0, data[at].astype(np.uint64))
        after = np.where(inner == np.repeat(sizes, sizes) - 1, 0, data[at + 2].astype(np.uint64))
        grams = before << np.uint64(16) | data[at + 1].astype(np.uint64) << np.uint64(8) | after
        self.grams = (mix(grams + np.uint64(1)) % np.uint64(BUCKETS)).astype(np.int64)

    def parts(self, words: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word buckets, trigram buckets and number of trigrams of all or some words."""
        sizes = np.diff(self.offsets)
        if words is None:
            return self.word, self.grams, sizes
        sizes = sizes[words]
        inner = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return self.word[words], self.grams[np.repeat(self.offsets[words], sizes) + inner], sizes

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """The overlapping windows as word numbers (-1 beyond the end), and the text of each."""
        counts = np.diff(self.bounds)
        each = np.where(counts > 0, 1 + np.maximum(0, -(-(counts - WINDOW) // STRIDE)), 0)
        owner = np.repeat(np.arange(len(counts)), each)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(each) - each, each)
        at = (self.bounds[:-1][owner] + nth * STRIDE)[:, None] + np.arange(WINDOW)
        padded = np.append(self.word_at, -1)
        return np.where(at < self.bounds[1:][owner][:, None], padded[np.minimum(at, len(self.word_at))], -1), owner


class Network:
    """Parameters and passes; every array is float32."""

    def __init__(self, seed: int = SEED):
        draw = np.random.default_rng(seed)
        make = lambda *shape: (draw.standard_normal(shape) / np.sqrt(shape[-2] if len(shape) > 1 else 1)).astype(np.float32)
        self.p = {
            "words": np.zeros((BUCKETS, WIDTH), np.float32),
            "grams": make(BUCKETS, WIDTH) * 8,
            "input": make(2, WIDTH, 3 * HIDDEN),
            "bias": np.zeros((2, 1, 3 * HIDDEN), np.float32),
            "state": make(2, HIDDEN, 3 * HIDDEN),
            "attention": make(2 * HIDDEN, 1),
            "output": make(2 * HIDDEN, 1),
            "shift": np.zeros(1, np.float32),
        }

    def embed(self, word: np.ndarray, grams: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Vectors of words from their own buckets and those of their trigrams, ``sizes`` to each word."""
        sums = np.add.reduceat(self.p["grams"][grams], np.cumsum(sizes) - sizes, axis=0)
        return self.p["words"][word] + sums / sizes[:, None].astype(np.float32)

    def forward(self, inputs: np.ndarray, words: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Logit of each window; ``inputs``: (2, words, 3 * HIDDEN), the gates' inputs by word."""
        p, n, full = self.p, len(words), keep is None and words.min() >= 0
        h = np.zeros((2, n, HIDDEN), np.float32)
        states = np.empty((2, WINDOW, n, HIDDEN), np.float32)
        for t in range(WINDOW):
            now = np.stack([words[:, t], words[:, WINDOW - 1 - t]])
            x = np.stack([inputs[0].take(now[0], 0, mode="wrap"), inputs[1].take(now[1], 0, mode="wrap")])
            u = h @ p["state"]
            gates = _sigmoid(x[..., : 2 * HIDDEN] + u[..., : 2 * HIDDEN])
            z, r = gates[..., :HIDDEN], gates[..., HIDDEN:]
            new = np.tanh(x[..., 2 * HIDDEN :] + r * u[..., 2 * HIDDEN :])
            real = None if full else (now >= 0)[..., None]
            if keep is not None:
                keep.append((h, z, r, new, u[..., 2 * HIDDEN :], real))
            moved = new + z * (h - new)
            h = moved if full else np.where(real, moved, h)
            states[0, t], states[1, WINDOW - 1 - t] = h[0], h[1]
        both = np.concatenate([states[0], states[1]], axis=-1)
        weight = np.where(words.T >= 0, (both @ p["attention"])[..., 0], -1e9)
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = (weight[..., None] * both).sum(axis=0)
        if keep is not None:
            keep.append((both, weight, pooled))
        return (pooled @ p["output"])[:, 0] + p["shift"][0]

    def gate_inputs(self, embedded: np.ndarray) -> np.ndarray:
        return embedded @ self.p["input"] + self.p["bias"]

    def logits(self, vocabulary: Vocabulary, words: np.ndarray) -> np.ndarray:
        """Logits of many windows; the incomplete ones, which need masks, come last."""
        inputs = self.gate_inputs(self.embed(*vocabulary.parts()))
        order, found = np.argsort(words[:, -1] < 0, kind="stable"), np.empty(len(words), np.float32)
        complete = int((words[:, -1] >= 0).sum())
        for begin, end in ((0, complete), (complete, len(words))):
            for at in range(begin, end, 1024):
                part = order[at : min(at + 1024, end)]
                found[part] = self.forward(inputs, words[part])
        return found

    def gradients(self, vocabulary: Vocabulary, words: np.ndarray, labels: np.ndarray) -> dict:
        """Gradients of the mean log loss over some windows, by backpropagation through time."""
        p, keep = self.p, []
        used, local = np.unique(words, return_inverse=True)
        local = local.reshape(words.shape) - int(used[0] < 0)
        used = used[used >= 0]
        word, grams, sizes = vocabulary.parts(used)
        x = self.embed(word, grams, sizes)
        d_logit = ((_sigmoid(self.forward(self.gate_inputs(x), local, keep)) - labels) / len(words)).astype(np.float32)
        both, weight, pooled = keep.pop()
        g = {"output": pooled.T @ d_logit[:, None], "shift": d_logit.sum(keepdims=True)}
        d_pooled = d_logit[:, None] * p["output"][:, 0]
        d_weight = (both * d_pooled).sum(axis=-1)
        d_score = weight * (d_weight - (weight * d_weight).sum(axis=0))
        g["attention"] = np.einsum("tnh,tn->h", both, d_score)[:, None]
        d_both = weight[..., None] * d_pooled + d_score[..., None] * p["attention"][:, 0]
        d_inputs = np.zeros((2, len(used), 3 * HIDDEN), np.float32)
        g["state"], d_h = np.zeros_like(p["state"]), np.zeros((2, len(words), HIDDEN), np.float32)
        for t in reversed(range(WINDOW)):
            h, z, r, new, u_new, real = keep[t]
            d_h = d_h + np.stack([d_both[t, :, :HIDDEN], d_both[WINDOW - 1 - t, :, HIDDEN:]])
            d_out = np.where(real, d_h, 0)
            d_new = d_out * (1 - z) * (1 - new * new)
            d_z = d_out * (h - new) * z * (1 - z)
            d_r = d_new * u_new * r * (1 - r)
            d_u = np.concatenate([d_z, d_r, d_new * r], axis=-1)
            d_x = np.concatenate([d_z, d_r, d_new], axis=-1)
            g["state"] += h.transpose(0, 2, 1) @ d_u
            d_h = d_u @ p["state"].transpose(0, 2, 1) + np.where(real, d_out * z, d_h)
            for side, column in ((0, t), (1, WINDOW - 1 - t)):
                there = local[:, column] >= 0
                np.add.at(d_inputs[side], local[there, column], d_x[side][there])
        g["bias"] = d_inputs.sum(axis=1, keepdims=True)
        g["input"] = x.T @ d_inputs
        d_x = (d_inputs @ p["input"].transpose(0, 2, 1)).sum(axis=0)
        g["words"], g["grams"] = np.zeros_like(p["words"]), np.zeros_like(p["grams"])
        np.add.at(g["words"], word, d_x)
        np.add.at(g["grams"], grams, np.repeat(d_x / sizes[:, None], sizes, axis=0))
        return g

    def score(self, texts: TextSlice) -> np.ndarray:
        """Probability of the most toxic window of each text; 0 for texts without words."""
        found = np.zeros(len(texts))
        vocabulary = Vocabulary(texts)
        if len(vocabulary.word):
            words, owner = vocabulary.windows()
            np.maximum.at(found, owner, _sigmoid(self.logits(vocabulary, words)))
        return found


def train(texts: list[bytes], labels: np.ndarray, owners: np.ndarray, steps: int = STEPS) -> Network | None:
    """Learn from windows of documents: text, the document's label and its number.

    None without documents of both classes.
    """
    if len(set(labels.tolist())) < 2:
        return None
    # One slice, so that all windows share one vocabulary.
    joined = pa.array(texts, pa.large_binary())
    data = np.frombuffer(joined.buffers()[2], np.uint8)
    vocabulary = Vocabulary(TextSlice(data, np.frombuffer(joined.buffers()[1], np.int64)[: len(texts) + 1], 0, lower=True))
    words, text_of = vocabulary.windows()
    labels, owners = labels[text_of].astype(np.float32), owners[text_of]
    network, draw = Network(), np.random.default_rng(SEED)
    first, second = ({k: np.zeros_like(v) for k, v in network.p.items()} for _ in range(2))
    classes = [np.flatnonzero(labels == label) for label in (0, 1)]
    for step in range(steps):
        if step and step % (steps // 5) == 0:
            # From now on a document stands for its most toxic window.
            order = np.lexsort((-network.logits(vocabulary, words), owners))
            top = order[np.concatenate([[True], owners[order][1:] != owners[order][:-1]])]
            classes = [top[labels[top] == label] for label in (0, 1)]
        chosen = np.concatenate([draw.choice(c, BATCH // 2) for c in classes])
        for name, g in network.gradients(vocabulary, words[chosen], labels[chosen]).items():
            first[name] += 0.1 * (g - first[name])
            second[name] += 0.01 * (g * g - second[name])
            scale = RATE * np.sqrt(1 - 0.99 ** (step + 1)) / (1 - 0.9 ** (step + 1)) * (1 - step / steps)
            network.p[name] = (network.p[name] - scale * first[name] / (np.sqrt(second[name]) + 1e-6)).astype(np.float32)
    return network


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by a checksum of their id, from which no label is learned."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def _gather(rows: DataFrame, network: Network | None = None) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Some windows of each of ``rows`` (doc_id, text, toxic), with label and document.

    They are the most toxic ones by ``network``, or without it spread over the text.
    """
    most = TOXIC_WINDOWS if network else SPREAD_WINDOWS

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1), lower=True):
                starts, ends = _words(texts)
                if not len(starts):
                    continue
                vocabulary = Vocabulary(texts)
                words, owner = vocabulary.windows()
                first = np.searchsorted(owner, np.arange(len(texts)))
                nth = np.arange(len(owner)) - first[owner]
                if network:
                    order = np.lexsort((-network.logits(vocabulary, words), owner))
                else:
                    each = -(-np.bincount(owner, minlength=len(texts)) // most)
                    order = np.lexsort((nth % each[owner] > 0, owner))
                chosen = np.sort(order[nth < most])
                begin = vocabulary.bounds[owner[chosen]] + nth[chosen] * STRIDE
                end = np.minimum(begin + WINDOW, vocabulary.bounds[owner[chosen] + 1])
                read = [b" ".join(texts.data[starts[i] : ends[i]].tobytes() for i in range(*span)) for span in zip(begin, end, strict=True)]
                of = pa.array(texts.first + owner[chosen])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(of), pa.array(read, pa.binary()), batch.column(2).take(of)], ["doc_id", "text", "toxic"]
                )

    found = rows.mapInArrow(windows, "doc_id bigint, text binary, toxic int").toPandas().sort_values(["doc_id", "text"])
    return [bytes(text) for text in found["text"]], found["toxic"].to_numpy(), found["doc_id"].to_numpy()


def train_on(docs: DataFrame, labels: DataFrame) -> Network | None:
    """Learn from a sample of at most TRAINING_DOCS labelled documents of either class.

    The sample is drawn by a hash of the id; rows without a label are ignored.
    """
    usable = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1)).select(
        F.col("doc_id").cast("bigint"), F.col("toxic").cast("int").alias("toxic")
    )
    by_hash = F.xxhash64("doc_id")
    sample = usable.where("toxic = 0").orderBy(by_hash).limit(TRAINING_DOCS)
    sample = sample.unionByName(usable.where("toxic = 1").orderBy(by_hash).limit(TRAINING_DOCS))
    checkpoint_root(docs.sparkSession)
    # Read twice, so the few documents are kept apart from the corpus.
    rows = docs.select(F.col("doc_id").cast("bigint"), "text").join(F.broadcast(sample), "doc_id").repartition(TRAINING_TASKS, "doc_id").checkpoint()
    first = train(*_gather(rows), steps=STEPS // 2)
    return first and train(*_gather(rows, first))


def toxicity_of(text: Column, network: Network | None) -> Column:
    """Score of a text column; a null, empty or blank text scores 0.

    Without a network (no labels of both classes) everything scores 0.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [network.score(s) if network else np.zeros(len(s)) for s in text_slices(texts, lower=True)]
        return pa.array(np.concatenate(parts or [np.zeros(0)]))

    return score(text)
