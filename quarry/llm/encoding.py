"""Whole-text tokenization with a per-worker memory of words already encoded."""

from __future__ import annotations

import functools
import os
from itertools import compress
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Characters that never join a neighbouring letter in one token.
SUFFIX_MARKS = ".,;:!?*&$%#()[]|"
# New words that go to the tokenizer in one call.
WORDS_A_CALL = 2000


class TextEncoder:
    """Encodes texts with a ``tokenizers`` file, reusing the ids of known words.

    Many vocabularies drop white space and never join words, so a text's ids
    are the ids of its words in a row. The encoder tests the vocabulary for
    that property; one that lacks it gets whole texts. ``max_words`` bounds the
    memory of ids; beyond it only the words of the latest texts stay. ``max_spans``
    bounds that of positions, which are forgotten together.
    """

    def __init__(self, path: str, max_words: int = 500_000, max_spans: int = 1_000_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.max_words, self.max_spans = max_words, max_spans
        size = self.tokenizer.get_vocab_size()
        self.dtype = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        plain = self._ids
        self.by_word = plain("one two\n\nthree , x") == [
            i for w in ("one", "two", "three", ",", "x") for i in plain(w)]
        self.folds_case = plain("ÀB Cd") == plain("àb cd")
        self.special = [t.content.lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.word_end = np.zeros(size, bool)
        if suffix:
            for token, i in self.tokenizer.get_vocab().items():
                self.word_end[i] = token.endswith(suffix)
        self.known: dict[str, bytes] = {"": b""}
        self.known_ends: dict[str, tuple[bytes, bytes]] = {"": (b"", b"")}

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _pack(self, ids) -> bytes:
        return np.array(ids, self.dtype).tobytes()

    def _folded(self, text: str) -> str:
        """The text in lower case, or as it is where that could change its ids.

        The tokenizer looks for special tokens and composes letters with their
        accents before it folds case.
        """
        lower = text.lower()
        if any(token in lower for token in self.special):
            return text
        if text.isascii():
            return lower
        same = "Σ" not in text and "İ" not in text and is_normalized("NFC", text) and is_normalized("NFC", lower)
        return lower if same else text

    def _words(self, text: str) -> list[str]:
        if self.folds_case:
            text = self._folded(text)
        return text.replace("\n", " ").split(" ")

    def encode(self, text: str) -> bytes:
        """Little-endian ids of the whole text, ``dtype`` wide each."""
        return self.encode_all([text])[0].as_py()

    def encode_all(self, texts: list[str], end: bytes = b"") -> pa.BinaryArray:
        """Ids of every whole text as ``encode`` gives them, each text's followed by ``end``.

        Every different word is looked up once for all texts.
        """
        if not self.by_word:
            return pa.array([self._pack(self._ids(text)) + end for text in texts], pa.binary())
        if self.folds_case:
            texts = list(map(self._folded, texts))
        lists = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.string()), "\n", " "), " ")
        words = lists.values.dictionary_encode()
        ids = self._known_ids(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        stops = lists.offsets.to_numpy()[1:]
        order = np.insert(words.indices.to_numpy(), stops, len(ids))
        found = pa.array([*ids, end], pa.binary()).take(pa.array(order))
        _, offsets, data = found.buffers()
        ends = np.frombuffer(offsets, np.int32)[np.append(0, stops + np.arange(1, len(stops) + 1))]
        return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(ends), data])

    def _known_ids(self, words: list[str]) -> list[bytes]:
        """The ids of each of some different words."""
        ids = list(map(self.known.get, words))
        new = set(compress(words, [i is None for i in ids]))
        if new:
            self._learn(new)
            ids = list(map(self.known.__getitem__, words))
        if len(self.known) > self.max_words:
            self.known = dict(zip(words, ids))
        return ids

    def _learn(self, words: set[str]) -> None:
        """Add words: letters followed by marks share the ids of both parts."""
        known, split, whole = self.known, [], set()
        for word in words:
            stem = word.rstrip(SUFFIX_MARKS)
            if stem != word and stem.isalpha():
                split.append((word, stem, word[len(stem):]))
                whole.update(part for part in split[-1][1:] if part not in known)
            else:
                whole.add(word)
        alphabetic = [w for w in whole if w.isalpha()]
        for first in range(0, len(alphabetic), WORDS_A_CALL):
            letters = alphabetic[first:first + WORDS_A_CALL]
            ids = np.array(self._ids(" ".join(letters)), self.dtype)
            ends = np.flatnonzero(self.word_end[ids]) + 1
            if len(ends) == len(letters) and ends[-1] == len(ids):
                data, width, start = ids.tobytes(), self.dtype.itemsize, 0
                for word, end in zip(letters, (ends * width).tolist()):
                    known[word] = data[start:end]
                    start = end
                whole.difference_update(letters)
        rest = list(whole)
        for word, code in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            known[word] = self._pack(code.ids)
        for word, stem, marks in split:
            known[word] = known[stem] + known[marks]

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """First and past-the-end character of every token of the whole text."""
        if not self.by_word:
            offsets = np.array(self.tokenizer.encode(text, add_special_tokens=False).offsets,
                               np.int64).reshape(-1, 2)
            return offsets[:, 0], offsets[:, 1]
        words, known = self._words(text), self.known_ends
        found = list(map(known.get, words))
        if None in found:
            new = list(set(compress(words, [f is None for f in found])))
            # One call for all new words; a word's tokens begin before the next word does.
            code = self.tokenizer.encode(" ".join(new), add_special_tokens=False)
            pairs = np.array(code.offsets, "<i4").reshape(-1, 2)
            begins = np.cumsum([0] + [len(word) + 1 for word in new]).astype("<i4")
            cuts = np.searchsorted(pairs[:, 0], begins)
            pairs -= np.repeat(begins[:-1], np.diff(cuts))[:, None]
            firsts, lasts = pairs[:, 0].tobytes(), pairs[:, 1].tobytes()
            cuts = (cuts * 4).tolist()
            for word, start, end in zip(new, cuts, cuts[1:]):
                known[word] = firsts[start:end], lasts[start:end]
            found = list(map(known.__getitem__, words))
        first = np.frombuffer(b"".join([f[0] for f in found]), "<i4").astype(np.int64)
        last = np.frombuffer(b"".join([f[1] for f in found]), "<i4").astype(np.int64)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        begins = np.cumsum(lengths + 1) - lengths - 1
        base = np.repeat(begins, [len(f[0]) // 4 for f in found])
        if len(known) > self.max_spans:
            self.known_ends = {"": (b"", b"")}
        return first + base, last + base


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The worker's encoder for a vocabulary file; it outlives single tasks."""
    # Spark already runs a task on each core, so more threads would only wait for each other.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(path)
