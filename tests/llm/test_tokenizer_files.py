import os
import random

from tokenizers import Tokenizer

from crmlens.llm import tokenizer_files
from crmlens.llm.chunk_memo import Memo


def test_ids_equal_the_library_for_random_characters():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, own, draw = Tokenizer.from_file(path), tokenizer_files.load(path), random.Random(8)
    signs = [chr(i) for i in (*range(0x20), 0x7F, 0x85, 0xA0, 0xAD)]
    texts = ["".join(draw.choices([*signs, *"  ..,,abCDé'日<|"], k=40)) for _ in range(3_000)]
    texts += [f"word{sign}{mark} next" for sign in signs for mark in ".,"]
    for text, ids in zip(texts, own.encode(texts), strict=True):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_every_word_is_remembered_once():
    own = tokenizer_files.TextTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    words = ["".join(random.Random(i).choices("abcdefgh", k=9)) for i in range(2_000)]
    own.encode([" ".join(words)])
    assert sum(len(m.young) + len(m.old) for m in vars(own).values() if isinstance(m, Memo)) == len(set(words))


def test_first_texts_may_have_no_plain_word():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ids = tokenizer_files.TextTokenizer(path).encode(["日本 42"])
    assert ids[0].tolist() == Tokenizer.from_file(path).encode("日本 42", add_special_tokens=False).ids
