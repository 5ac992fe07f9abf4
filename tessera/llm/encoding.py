"""Encoding texts with a ``tokenizers`` model, each distinct word once per worker and stage.

The supported models (byte-level BPE and BPE with word ends) begin a new
piece at every space that a visible character follows and around a line end
between words, so a text's ids are the ids of its pieces in order, special
strings included.  They also part punctuation from the letter or digit before
it, so a word's ids serve with any punctuation after it.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path
from typing import TYPE_CHECKING
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tessera.llm.words import separators, stage_cache

if TYPE_CHECKING:
    from tokenizers import Tokenizer

_CACHED_WORDS, _CACHED_CHARS, _WORDS_A_CALL, _WORDS_A_TEXT, _COMPARED_WORDS = 600_000, 64, 8192, 256, 2000
# Marks that may end a word; the brackets, bars and underscores of special strings are not among them.
_END_MARKS = np.isin(np.arange(256), list(b"!\"#$%&()*+,-./:;=?@"))
_ASCII_BLANKS = separators((0x09, 0x0D), (0x1C, 0x20))
_OTHER_BLANKS = [chr(c).encode() for c in range(0x80, 0x3001) if chr(c).isspace()]
_BLANK_LEADS = np.isin(np.arange(256), [c[0] for c in _OTHER_BLANKS])


@dataclass(frozen=True)
class TokenizerModel:
    """A tokenizer file's content, which travels to the executors with the job."""

    content: str

    @classmethod
    def from_file(cls, path: str) -> "TokenizerModel":
        return cls(Path(path).read_text(encoding="utf-8"))

    @property
    def version(self) -> str:
        """SHA-256 of the model and the library's version: what the ids of a text depend on."""
        import tokenizers

        return hashlib.sha256(f"{tokenizers.__version__}\n{self.content}".encode()).hexdigest()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; NULL is an empty text."""
        key = hashlib.md5(self.content.encode()).hexdigest()
        encoders = stage_cache()
        if key not in encoders:
            encoders[key] = _Encoder(self.content)
        return encoders[key].encode(texts)


class _PlainWords:
    """Encodes words of letters many to a text, with no rules but those that such words need.

    Normalising and splitting rules take longer than the model itself and leave
    such words as they are.  Whether that holds for a tokenizer is compared on
    the first words.  Tokens show where a word begins or ends, so no offsets are
    needed.
    """

    def __init__(self, tokenizer: "Tokenizer", marked: list[int], at_end: bool) -> None:
        self.tokenizer, self.at_end = _whole(tokenizer), at_end
        self.marked = np.zeros(tokenizer.get_vocab_size() + max(marked, default=0) + 1, bool)
        self.marked[marked] = True

    @classmethod
    def of(cls, content: str) -> "_PlainWords | None":
        """None for a model whose tokens do not tell words apart."""
        from tokenizers import Tokenizer

        rules = json.loads(content)
        steps, normalizer, vocab = rules.get("pre_tokenizer") or {}, rules.get("normalizer") or {}, rules["model"]["vocab"]
        steps, suffix = steps.get("pretokenizers", [steps]), rules["model"].get("end_of_word_suffix")
        if suffix and any(step.get("behavior") == "Removed" for step in steps):
            lower = [step for step in normalizer.get("normalizers", [normalizer]) if step.get("type") == "Lowercase"]
            rules["normalizer"] = {"type": "Sequence", "normalizers": lower}
            spaces = {"type": "Split", "pattern": {"String": " "}, "behavior": "Removed", "invert": False}
            steps = [spaces, *(step for step in steps if step["type"] == "ByteLevel")]
            rules["pre_tokenizer"] = {"type": "Sequence", "pretokenizers": steps}
            return cls(Tokenizer.from_str(json.dumps(rules)), [i for token, i in vocab.items() if token.endswith(suffix)], True)
        if not normalizer and not suffix and [step.get("type") for step in steps] == ["ByteLevel"]:
            return cls(Tokenizer.from_str(content), [i for token, i in vocab.items() if token.startswith("\u0120")], False)
        return None

    def fits(self, word: str) -> bool:
        """Letters only, of scripts that all Unicode versions agree on, and still letters in lower case."""
        if word[:1] == " ":
            word = word[1:]
        elif not self.at_end:
            return False
        return word.isalpha() and (word.isascii() or (
            max(word) < "\u0530" and word.lower().isalpha() and is_normalized("NFC", word)))

    def encode(self, words: list[str]) -> Iterator[bytes]:
        for at in range(0, len(words), _WORDS_A_CALL):
            some = [word if word[0] == " " else " " + word for word in words[at:at + _WORDS_A_CALL]]
            texts = ["".join(some[k:k + _WORDS_A_TEXT]) for k in range(0, len(some), _WORDS_A_TEXT)]
            found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            ids = np.fromiter(chain.from_iterable([x.ids for x in found]), "<u4")
            cuts = np.flatnonzero(self.marked[ids])
            cuts = [0, *(4 * cuts + 4).tolist()] if self.at_end else [*(4 * cuts).tolist(), 4 * len(ids)]
            if len(cuts) != len(some) + 1:  # some token that shows a word's border is elsewhere in a word, or missing
                yield from _encoded(self.tokenizer, some)
                continue
            ids = ids.tobytes()
            yield from [ids[a:b] for a, b in zip(cuts, cuts[1:])]


def _whole(tokenizer: "Tokenizer") -> "Tokenizer":
    """The tokenizer without truncation and padding."""
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class _Encoder:
    def __init__(self, content: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each task one core
        from tokenizers import Tokenizer

        self.tokenizer = _whole(Tokenizer.from_str(content))
        # Words in use, and those of the time before: what is met again returns, the rest goes when there is no room.
        self.ids: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}
        self.marks: dict[str, bytes] = {"": b""}
        self.plain = _PlainWords.of(content)
        self.compared = False

    def encode(self, texts: list[str | None]) -> list[bytes]:
        if len(self.ids) > _CACHED_WORDS:
            self.ids, self.earlier, self.marks = {}, self.ids, {"": b""}
        pieces, first = _pieces(pa.array([text or "" for text in texts], pa.large_string()))
        pieces = pieces.dictionary_encode()
        words, marks = (part.dictionary_encode() for part in _without_marks(pieces.dictionary))
        ids = [pa.array(found, pa.large_binary()).take(part.indices) for part, found in (
            (words, self._word_ids(_listed(words.dictionary))), (marks, self._mark_ids(_listed(marks.dictionary))))]
        found = pc.binary_join_element_wise(*ids, pa.scalar(b"", pa.large_binary())).take(pieces.indices)
        _, ends, data = found.buffers()
        ends = np.frombuffer(ends, np.int64)[first]
        return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(ends), data]).to_pylist()

    def _word_ids(self, words: list[str]) -> list[bytes]:
        found = list(map(self.ids.get, words))
        missing = [k for k, ids in enumerate(found) if ids is None]
        for k in missing:
            found[k] = self.earlier.get(words[k])
        new = [k for k in missing if found[k] is None]
        plain = [k for k in new if self.plain.fits(words[k])] if self.plain else []
        if plain and not self.compared:
            self.compared = len(plain) >= _COMPARED_WORDS
            some = [words[k] for k in plain[:_COMPARED_WORDS]]
            if list(self.plain.encode(some)) != list(_encoded(self.tokenizer, some)):
                self.plain, plain = None, []
        if plain:
            for k, ids in zip(plain, self.plain.encode([words[k] for k in plain])):
                found[k] = ids
            new = [k for k in new if found[k] is None]
        for k, ids in zip(new, _encoded(self.tokenizer, [words[k] for k in new])):
            found[k] = ids
        self.ids.update((words[k], found[k]) for k in missing if len(words[k]) <= _CACHED_CHARS)
        return found

    def _mark_ids(self, marks: list[str]) -> list[bytes]:
        """The ids of punctuation that follows a letter or digit."""
        for new in set(marks).difference(self.marks):
            alone, followed = _encoded(self.tokenizer, ["a", "a" + new])
            self.marks[new] = followed[len(alone):]
        return [self.marks[m] for m in marks]


def _encoded(tokenizer: "Tokenizer", texts: list[str]) -> Iterator[bytes]:
    for at in range(0, len(texts), _WORDS_A_CALL):
        found = [x.ids for x in tokenizer.encode_batch_fast(texts[at:at + _WORDS_A_CALL], add_special_tokens=False)]
        ids = np.fromiter(chain.from_iterable(found), "<u4").tobytes()
        ends = (4 * np.cumsum([0, *map(len, found)])).tolist()
        yield from (ids[a:b] for a, b in zip(ends, ends[1:]))


def _blanks(data: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 ``data`` belong to white space."""
    blank = _ASCII_BLANKS[data]
    leads = np.flatnonzero(_BLANK_LEADS[data])
    for char in _OTHER_BLANKS if len(leads) else ():
        at = leads[leads <= len(data) - len(char)]
        for k, byte in enumerate(char):
            at = at[data[at + k] == byte]
        for k in range(len(char)):
            blank[at + k] = True
    return blank


def _pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The pieces of all texts, and the index of each text's first, with their number appended.

    A piece begins with a text, at a space before a visible character, at a line
    end after one, and behind a line end between two.
    """
    _, offsets, buffer = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[:len(texts) + 1]
    data = np.frombuffer(buffer, np.uint8)[:offsets[-1]] if offsets[-1] else np.zeros(0, np.uint8)
    seen = np.concatenate(([False], ~_blanks(data), [False]))  # seen[i + 1] is byte i
    line_end = (data == 0x0A) & seen[:-2]
    begins = ((data == 0x20) & seen[2:]) | line_end
    begins[1:] |= (line_end & seen[2:])[:-1]
    begins[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.append(np.flatnonzero(begins), len(data))
    return _strings(starts, buffer), np.searchsorted(starts, offsets)


def _without_marks(pieces: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Each piece up to its last letter or digit and the marks behind it; whole if anything else is behind."""
    _, offsets, buffer = pieces.buffers()
    offsets = np.frombuffer(offsets, np.int64)[:len(pieces) + 1]
    if not len(pieces):
        return pieces, pieces
    data = np.frombuffer(buffer, np.uint8)[:offsets[-1]]
    last = np.maximum.accumulate(np.where(_END_MARKS[data], 0, np.arange(1, len(data) + 1)))[offsets[1:] - 1]
    ends = np.maximum(last, offsets[:-1])
    cut = _strings(np.append(np.column_stack((offsets[:-1], ends)).ravel(), offsets[-1]), buffer)
    ends = np.where(pc.utf8_is_alnum(pc.utf8_slice_codeunits(cut[::2], -1)), ends, offsets[1:])
    cut = _strings(np.append(np.column_stack((offsets[:-1], ends)).ravel(), offsets[-1]), buffer)
    return cut[::2], cut[1::2]


def _strings(offsets: np.ndarray, data: pa.Buffer | None) -> pa.Array:
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), data])


def _listed(strings: pa.Array) -> list[str]:
    return strings.to_numpy(zero_copy_only=False).tolist()  # several times faster than to_pylist
