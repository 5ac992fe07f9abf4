"""Ids taken word by word equal those that the tokenizers library gives for the whole text."""

from __future__ import annotations

import gc
import os
import weakref
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from tessera.llm import words
from tessera.llm.encoding import TokenizerModel

# Made-up texts: words before marks, special strings, blanks and characters of other scripts.
TEXTS = [
    None, "", " ", "word word, word. (word) word?! word... word", "a<|endoftext|>. b", "foo <|startoftext|>, foo",
    "x . y ,z", "don't. it's, we'll! 'tis", "é. à, ². 3.5, 1,000.", "  a.  b,\n c.\t", "ß, Σ. ΑΣ, ١! 中。 中.",
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_the_librarys(name):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    expected = [library.encode(text or "", add_special_tokens=False).ids for text in TEXTS]
    model = TokenizerModel.from_file(path)
    for _ in range(2):  # the second time from the worker's cache
        assert [np.frombuffer(ids, "<u4").tolist() for ids in model.encode(TEXTS)] == expected


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_part_texts_where_the_tokenizer_does(name):
    from tokenizers import Tokenizer

    # Made-up texts: parts that meet in every way, blanks and line ends above all.
    parts = [" ", "  ", "\n", "\n\n", "\t", "\r\n", "\u00a0", "\u3000", "\x1f", "ab", "Été", "İΣ",
             "a\u0301", "7", ".", "...", "'s", "“", "中", "<|endoftext|>"]
    pick = np.random.default_rng(5).integers(0, len(parts), (4000, 7))
    texts = ["".join(parts[k] for k in row) for row in pick]
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    expected = [x.ids for x in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    found = [np.frombuffer(ids, "<u4").tolist() for ids in TokenizerModel.from_file(path).encode(texts)]
    assert [t for t, a, b in zip(texts, found, expected) if a != b] == []


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_known_words_need_no_tokenizer_wherever_they_stand(name):
    from tessera.llm.encoding import _Encoder

    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        content = file.read()
    expected = _Encoder(content).encode(["two one.\none two"])
    encoder = _Encoder(content)
    encoder.encode(["one two.\ntwo one"])
    encoder.tokenizer = encoder.plain = None
    assert encoder.encode(["two one.\none two"]) == expected


def test_words_are_kept_within_a_stage_and_dropped_in_the_next(monkeypatch):
    from tessera.llm import encoding

    made, encoder = [], encoding._Encoder
    monkeypatch.setattr(encoding, "_Encoder", lambda content: made.append(weakref.ref(new := encoder(content))) or new)
    stage = SimpleNamespace(stageId=lambda: number)
    monkeypatch.setattr(words, "TaskContext", SimpleNamespace(get=lambda: stage))
    model = TokenizerModel.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    batch = pa.record_batch({"text": ["some words", "more words"]})
    number = 1
    for _ in range(2):  # two tasks
        for part in words.slices(iter([batch])):
            model.encode(part.column("text").to_pylist())
    assert len(made) == 1 and made[0]() is not None
    number = 2
    list(words.slices(iter([batch])))
    gc.collect()
    assert made[0]() is None
