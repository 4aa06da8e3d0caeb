"""Work on the words of many texts at once, as arrays."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions starts[i] .. starts[i] + lengths[i] - 1 of every i, end to end."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def ids_by_word(
    texts: pa.Array,
    encode_words: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
    encode_text: Callable[[str], np.ndarray],
    first_apart: bool,
    whole: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts end to end, and where each text's begin (with the end of the last).

    For vocabularies in which a token may start with a space but never goes on
    across one: a text then splits into independent words before each single
    space, and each distinct word is encoded once. ``encode_words`` returns the
    ids of the words, each with a space before it, and where each word's begin.
    Texts with a blank next to other white space or at an end are encoded whole,
    as are those that ``whole`` marks.
    ``first_apart``: a text's first word has no space before it.
    """
    lists = pc.split_pattern(texts, " ")
    bounds = lists.offsets.to_numpy().astype(np.int64) - lists.offsets[0].as_py()
    coded = lists.flatten().dictionary_encode()
    word, words = coded.indices.to_numpy().astype(np.int64), coded.dictionary
    plain = pc.and_(pc.equal(pc.utf8_trim_whitespace(words), words), pc.greater(pc.binary_length(words), 0))
    found, starts = encode_words(pc.if_else(plain, words, "x").to_pylist())
    odd = np.add.reduceat(~plain.to_numpy(zero_copy_only=False)[word], bounds[:-1]) > 0
    if whole is not None:
        odd |= whole

    alone = [
        encode_text(texts[int(i)].as_py() if odd[i] else words[int(word[bounds[i]])].as_py())
        for i in (range(len(texts)) if first_apart else np.flatnonzero(odd))
    ]
    at = bounds[:-1] if first_apart else bounds[:-1][odd]
    word[at] = len(words) + np.arange(len(at))
    keep = ~np.repeat(odd, np.diff(bounds))
    keep[bounds[:-1]] = True
    sizes = np.concatenate([np.diff(starts), np.array([len(a) for a in alone], np.int64)])
    source = np.concatenate([found, *alone])
    begins = np.cumsum(sizes) - sizes
    lengths = np.where(keep, sizes[word], 0)
    ends = np.concatenate([[0], np.cumsum(lengths)])
    return source[ranges(begins[word], lengths)], ends[bounds]


#: One odd factor and its inverse modulo 2**64, and a random number for each byte.
FACTOR = 0x9E3779B97F4A7C15
BYTES = np.random.default_rng(1).integers(1, 2**63, 256).astype(np.uint64)


@lru_cache(2)
def _powers(factor: int, size: int) -> np.ndarray:
    powers = np.full(size, factor, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


class WordText:
    """A text of words between single spaces or line breaks, with hashes of any run of its words."""

    def __init__(self, text: bytes):
        self.text = text
        data = np.frombuffer(text, np.uint8)
        breaks = np.flatnonzero((data == 32) | (data == 10))
        self.starts = np.concatenate([[0], breaks + 1]).astype(np.int64)
        self.ends = np.concatenate([breaks, [len(text)]]).astype(np.int64)
        # Powers for the next power of two, so that few lengths are ever computed.
        size = 1 << max(10, len(text).bit_length())
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTES[data] * _powers(FACTOR, size)[: len(text)], dtype=np.uint64)])
        self.inverse = _powers(pow(FACTOR, -1, 2**64), size)

    def hashes(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the words ``first`` to ``last`` of each pair, whatever stands around them."""
        start = self.starts[first]
        value = (self.sums[self.ends[last]] - self.sums[start]) * self.inverse[start]
        value ^= value >> np.uint64(32)
        value *= np.uint64(0xD6E8FEB86659FD93)
        return value ^ (value >> np.uint64(29))


def spaced_words(text: str | None) -> bytes:
    """A text's words, which ASCII white space parts, with one space between them."""
    return b" ".join((text or "").encode().split())
