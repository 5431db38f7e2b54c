"""Token ids of whole texts, each distinct word encoded once while it is remembered.

Tokenizers that first split a text into words, white space and punctuation
give a word the same ids wherever it stands.  Looking repeated words up is
then many times faster than encoding them again, and the result is the same.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

#: Letters that stay one word for the tokenizer, with the space before them.
LETTERS = "".join(chr(c) for c in range(0x41, 0x100) if chr(c).isalpha() and chr(c) not in "ªµº")
PLAIN_WORD = re.compile(f" ?[{LETTERS}]+")


def bytes_in(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of the 256 bytes, true for those in the ranges, ends included."""
    table = np.zeros(256, dtype=bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


ALNUM = bytes_in((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A))
#: ASCII punctuation without the apostrophe, which may begin a contraction.
MARKS = bytes_in((0x21, 0x26), (0x28, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E))
#: First bytes of characters of one to four bytes in UTF-8 that are never white space.
SOLID = [bytes_in((0x21, 0x7E)), bytes_in((0xC3, 0xDF)), bytes_in((0xE0, 0xE0), (0xE4, 0xEF)), bytes_in((0xF0, 0xF4))]


def word_starts(data: np.ndarray) -> np.ndarray:
    """Whether UTF-8 text may be cut before each byte, so that the parts have the ids of the whole.

    Cuts stand before a single space and around a single line feed between
    words, and between ASCII letters or digits and punctuation.
    """
    cut = np.zeros(len(data) + 1, dtype=bool)
    alnum, marks = ALNUM[data], MARKS[data]
    cut[1:-1] = (alnum[:-1] & marks[1:]) | (marks[:-1] & alnum[1:])
    gaps = np.flatnonzero((data == 0x20) | (data == 0x0A))
    gaps = gaps[(gaps > 0) & (gaps < len(data) - 1)]
    after = np.logical_or.reduce([solid[data[gaps + 1]] for solid in SOLID])
    before = np.logical_or.reduce([solid[data[np.maximum(gaps - size, 0)]] & (gaps >= size) for size, solid in enumerate(SOLID, 1)])
    gaps = gaps[before & after]
    cut[gaps] = True
    cut[gaps[data[gaps] == 0x0A] + 1] = True
    return cut


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, adding no special tokens.

    For tokenizers whose pre-tokenizer separates words at white space and
    letters from punctuation.  Text that names an added token of the tokenizer
    gets its id, as when the tokenizer encodes it whole.  ``max_words`` bounds
    the words remembered; leaving the encoder's context forgets them.
    """

    def __init__(self, path: str, max_words: int = 700_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.max_words = max_words
        self.known: dict[str, bytes] = {}
        # What the tokenizer's model is given for a space and for each letter.
        self.spelling = {ord(c): self._spell(c) for c in LETTERS} | {ord(" "): self._spell(" a")[:-1]}
        # Some tokenizers ignore case and which white space stands between words.
        self.folds = self._spell(" A") == self._spell("\na") == "a"

    def _spell(self, text: str) -> str:
        """The pieces into which the tokenizer cuts a text, as its model gets them."""
        normalizer = self.tokenizer.normalizer
        pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(text) if normalizer else text)
        return "".join(piece for piece, _ in pieces)

    def __enter__(self) -> WordEncoder:
        return self

    def __exit__(self, *error: object) -> None:
        self.known = {}

    def _learn(self, words: set[str]) -> None:
        plain = [*filter(PLAIN_WORD.fullmatch, words)]
        self._learn_plain(plain)
        new = list(words.difference(plain))
        for word, encoded in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.known[word] = np.array(encoded.ids, dtype="<u4").tobytes()

    def _learn_plain(self, words: list[str]) -> None:
        """Words of letters go straight to the tokenizer's model, as it would get them from a text."""
        tokenize, ids, edges = self.tokenizer.model.tokenize, [], [0]
        for word in words:
            ids += [token.id for token in tokenize(word.translate(self.spelling))]
            edges.append(4 * len(ids))
        packed = np.array(ids, dtype="<u4").tobytes()
        self.known.update(zip(words, map(packed.__getitem__, map(slice, edges, edges[1:]))))

    def fold(self, text: str) -> str:
        """A text with the same ids and fewer distinct words."""
        if not self.folds:
            return text
        text = text.replace("\n", " ")
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return text  # letters may be composed with marks, which depends on their case
        return text.lower()

    def encode_many(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text; null is empty text.  New words of many texts are learned together."""
        held, size = [], 0
        for text in texts:
            held.append(text or "")
            size += len(held[-1])
            if size > 8_000_000:
                yield from self._encode_held(held)
                held, size = [], 0
        yield from self._encode_held(held)

    def _encode_held(self, texts: list[str]) -> Iterator[bytes]:
        """Number the distinct words, look each up once, and lay their ids out in the order of the texts."""
        # Added tokens may reach over words.
        odd = {i for i, text in enumerate(texts) if any(token in text for token in self.added)}
        parts = [b"" if i in odd else self.fold(text).encode() for i, text in enumerate(texts)]
        starts = np.cumsum([0, *map(len, parts)])
        data = b"".join(parts)
        cut = word_starts(np.frombuffer(data, dtype=np.uint8))
        cut[starts] = True
        edges = np.flatnonzero(cut)
        words = pa.LargeStringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges), pa.py_buffer(data)).dictionary_encode()
        # By way of numpy, which makes the strings ten times faster than to_pylist.
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = pa.array(self._look_up(distinct), pa.large_binary()).take(words.indices)
        _, places, data = ids.buffers()
        bounds = np.frombuffer(places, dtype=np.int64)[np.searchsorted(edges, starts)].tolist()
        data = memoryview(data or b"")
        for i, (start, end) in enumerate(zip(bounds, bounds[1:])):
            yield self._encode_whole(texts[i]) if i in odd else bytes(data[start:end])

    def _look_up(self, words: list[str]) -> list[bytes]:
        self.known[""] = b""
        found = [*map(self.known.get, words)]
        new = {word for word, ids in zip(words, found) if ids is None}
        if not new:
            return found
        if len(self.known) + len(new) > self.max_words:
            self.known, new = {"": b""}, {*words} - {""}
        self._learn(new)
        return [self.known[word] for word in words]

    def _encode_whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        """The ids of one text."""
        return next(self.encode_many([text]))


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The process's encoder for one tokenizer file."""
    return WordEncoder(path)
