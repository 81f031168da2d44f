"""Words of whole Arrow text columns as 64-bit hashes, without a loop over words.

A word is a maximal run of bytes that are not separators. Its hash is a
polynomial over its bytes, read off one running sum over the text buffer, so
hashing costs a few array operations per block of text. Blocks end at
separators or text ends and bound the memory used, however long a text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit over all output bits."""
    x = np.atleast_1d(np.asarray(x, dtype=np.uint64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _bytes_where(test) -> np.ndarray:
    return np.array([bool(test(b)) for b in range(256)])


#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = _bytes_where(lambda b: b == 32 or 9 <= b <= 13)
#: Every ASCII character but letters and digits; other scripts count as letters.
PUNCTUATION = _bytes_where(lambda b: b < 128 and not chr(b).isalnum())

_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * MULTIPLIER)
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[65:91] = _BYTE_CODES[97:123]

_INVERSE = np.uint64(pow(int(MULTIPLIER), -1, 1 << 64))
_powers = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base ** 0, base ** 1, ... modulo 2 ** 64, at least ``n`` of them."""
    have = _powers.get(int(base))
    if have is None or len(have) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[int(base)] = np.cumprod(steps, dtype=np.uint64)
    return have


@dataclass
class Words:
    """Words of some texts in order: text ``i`` has ``first[i]`` to ``first[i + 1]``.

    ``start`` and ``end`` are byte offsets into ``data``, the texts' common buffer.
    """

    first: np.ndarray
    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray

    @property
    def count(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.count)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the n + 1 offsets of its texts; NULL is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1] \
        if len(texts) else np.zeros(1, dtype=np.int64)
    return np.frombuffer(data or b"", dtype=np.uint8), offsets


def _blocks(data: np.ndarray, bounds: np.ndarray, separators: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut the texts' bytes into blocks that no word crosses."""
    lo, end = int(bounds[0]), int(bounds[-1])
    while lo < end:
        hi = min(lo + BLOCK_BYTES, end)
        text_end = int(bounds[np.searchsorted(bounds, hi, side="right") - 1])
        if text_end > lo:
            hi = text_end
        else:  # inside one long text: go on to its end or its next separator
            text_end = int(bounds[np.searchsorted(bounds, hi)])
            while hi < text_end and not separators[data[hi]]:
                ahead = separators[data[hi:min(hi + BLOCK_BYTES, text_end)]]
                hi += int(np.argmax(ahead)) if ahead.any() else len(ahead)
        yield lo, hi
        lo = hi


def words_of(texts: pa.Array, separators: np.ndarray = WHITE_SPACE, fold_case: bool = False) -> Words:
    """Hash every word of every text; ``fold_case`` reads A-Z as a-z."""
    data, bounds = text_buffer(texts)
    codes = _FOLDED_CODES if fold_case else _BYTE_CODES
    starts, ends, hashes = [], [], []
    for lo, hi in _blocks(data, bounds, separators):
        block = data[lo:hi]
        gap = separators[block]
        edges = bounds[np.searchsorted(bounds, lo):np.searchsorted(bounds, hi, side="right")] - lo
        after_gap = np.empty(len(block), dtype=bool)
        after_gap[0] = True
        after_gap[1:] = gap[:-1]
        after_gap[edges[edges < len(block)]] = True
        before_gap = np.empty(len(block), dtype=bool)
        before_gap[-1] = True
        before_gap[:-1] = gap[1:]
        before_gap[edges[edges > 0] - 1] = True
        start = np.flatnonzero(after_gap & ~gap)
        end = np.flatnonzero(before_gap & ~gap) + 1
        running = np.zeros(len(block) + 1, dtype=np.uint64)
        np.cumsum(codes[block] * powers(MULTIPLIER, len(block))[:len(block)], out=running[1:])
        hashes.append(mix((running[end] - running[start]) * powers(_INVERSE, len(block) + 1)[start]))
        starts.append(start + lo)
        ends.append(end + lo)
    join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, dtype=kind)
    start = join(starts, np.int64)
    return Words(np.searchsorted(start, bounds), join(hashes, np.uint64), start, join(ends, np.int64), data)


def hash_words(words: list[str], fold_case: bool = False) -> np.ndarray:
    """The hashes that ``words_of`` gives these single words."""
    return words_of(pa.array(words, pa.string()), _bytes_where(lambda b: False), fold_case).hash


def sequences(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``n`` consecutive words within a text.

    Returns the hashes in text order and, like ``Words.first``, where each
    text's runs start. Texts with fewer than ``n`` words have none.
    """
    counts = np.maximum(words.count - (n - 1), 0)
    first = np.concatenate([[0], np.cumsum(counts)])
    if not first[-1]:
        return np.zeros(0, dtype=np.uint64), first
    total = len(words.hash) - n + 1
    rolled = np.zeros(total, dtype=np.uint64)
    for j in range(n) if n <= 8 else ():
        rolled = rolled * MULTIPLIER + words.hash[j:j + total]
    if n > 8:
        running = np.zeros(len(words.hash) + 1, dtype=np.uint64)
        np.cumsum(words.hash * powers(MULTIPLIER, len(words.hash))[:len(words.hash)], out=running[1:])
        rolled = (running[n:] - running[:-n]) * powers(_INVERSE, total)[:total]
    keep = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], counts)
    return mix(rolled[keep]), first
