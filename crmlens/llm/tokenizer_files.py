"""Encoding whole texts with a tokenizer file, word by word where that is exact.

Tokenizers that fold case, drop white space and mark the last token of each
word encode every word by itself.  Their texts are looked up by chunks between
white space, and only new words reach the library, many in one call.  Other
tokenizers get the whole text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from functools import lru_cache

import numpy as np

from crmlens.llm.chunk_memo import Memo

#: Chunks remembered, about half of what is kept at most.
MEMO_LIMIT = 350_000
#: Chunks of Latin letters, whose lower case and composed form are the same everywhere, then marks.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:;=?@\[-`{-~]*)").fullmatch
#: Turns the marks of Latin-1 into full stops, and all else into letters.  The separators U+001C to U+001F are
#: white space to Python but not to tokenizers.
_MARKS = bytes(ord("a" if chr(i).isalnum() or (chr(i).isspace() and i not in range(0x1C, 0x20)) else ".") for i in range(256))


def _chunks(text: str) -> list[str]:
    """A text cut at white space.

    If it is in Latin-1 and has no two marks side by side, so no special token
    either, case is folded and final stops and commas are cut off as well: the
    tokenizer would do both, and fewer different chunks are left.
    """
    text = text.replace("\n", " ")
    try:
        simple = b".." not in text.encode("latin-1").translate(_MARKS)
    except UnicodeEncodeError:
        simple = False
    return (text.lower().replace(". ", " . ").replace(", ", " , ") if simple else text).split(" ")


class TextTokenizer:
    """Ids as the library of a ``.json`` (tokenizers) or ``.model`` (sentencepiece) file gives them,
    without added special tokens, truncation or padding."""

    def __init__(self, path: str):
        self.by_word = False
        if path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self._encode = lambda texts: model.encode(texts, num_threads=1)
            return
        from tokenizers import Tokenizer, pre_tokenizers

        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self._encode = lambda texts: [x.ids for x in self.library.encode_batch_fast(texts, add_special_tokens=False)]
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        suffix = spec["model"].get("end_of_word_suffix")
        kinds = {x["type"] for x in (spec.get("normalizer") or {}).get("normalizers", [])}
        if suffix and {"Lowercase", "Replace"} <= kinds and not self._encode([" \n "])[0]:
            self.by_word = True
            vocabulary = self.library.get_vocab()
            self.last = np.zeros(max(vocabulary.values()) + 1, bool)
            self.last[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
            # New words come folded and one by one, so this copy only maps their bytes and merges.
            self.folded = Tokenizer.from_file(path)
            self.folded.normalizer = None
            self.folded.pre_tokenizer = pre_tokenizers.Sequence(
                [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
            )
            self.chunks = Memo(self._encode_chunks, MEMO_LIMIT)

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Ids of plain words, which end where a token ends a word."""
        lines = [" ".join(words[i : i + 500]) for i in range(0, len(words), 500)]
        found = self.folded.encode_batch_fast(lines, add_special_tokens=False)
        ids = np.concatenate([np.array(x.ids, np.int32) for x in found] or [np.zeros(0, np.int32)])
        data, ends = ids.tobytes(), ((np.flatnonzero(self.last[ids]) + 1) * 4).tolist()
        return {word: data[a:b] for word, a, b in zip(words, [0, *ends][:-1], ends, strict=True)}

    def _encode_chunks(self, chunks: list[str]) -> Iterable[bytes]:
        """Ids of chunks.  Their words aren't remembered: most are chunks themselves, and would be kept twice."""
        parts = [m.groups() if m else None for m in map(_PLAIN, chunks)]
        words = [p[0].lower() for p in parts if p]
        marks = [p[1] for p in parts if p]
        known = self._encode_words(list({*words, *marks} - {""}))
        plain = iter([known[w] + known[m] if m else known[w] for w, m in zip(words, marks, strict=True)])
        other = [chunk for chunk, p in zip(chunks, parts, strict=True) if not p]
        rest = iter([np.array(ids, np.int32).tobytes() for ids in self._encode(other)] if other else [])
        return [next(plain if p else rest) for p in parts]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if not self.by_word:
            return [np.array(ids, np.int32) for ids in self._encode(texts)]
        chunks = list(map(_chunks, texts))
        known = self.chunks.ready(chunks)
        return [np.frombuffer(b"".join(map(known, own)), np.int32) for own in chunks]


@lru_cache(maxsize=2)
def load(path: str) -> TextTokenizer:
    """The tokenizer of a file, kept by each Python worker."""
    return TextTokenizer(path)
