"""Stretches of a text that repeat with a fixed period, found with a suffix array.

If two places of a text share exactly their next ``d`` words and lie ``d``
words apart, a square ends there: the same ``d`` words twice, which no longer
continue. In the suffix array of the text such places fall into two
neighbouring ranges that share ``d`` words. For every border between two
ranges the smaller one is walked, and each of its places ``i`` asks where
``i + d`` and ``i - d`` stand. Squares are then rotated to the left as far as
the words allow, which merges all squares of a run into one.

Texts are worked in batches. A word only equals words of its own text, so one
suffix array serves a whole batch and never joins two texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import Words, mix, sequences, words_of

TEXTS_AT_ONCE = 500
#: Places of smaller ranges that are looked up at a time.
PLACES_AT_ONCE = 1 << 20
#: A run repeats its period at least this often.
REPEATS = 3


def _equal(level: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether places ``a`` and ``b``, the later ones, have the same rank; places outside the text have none."""
    inside = (a >= 0) & (b < len(level))
    return inside & (level[np.where(inside, a, 0)] == level[np.where(inside, b, 0)])


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffixes in order, and the rank of every place by its first 1, 2, 4, ... symbols.

    The last ranks are all different and so give each suffix its position.
    Each round sorts only suffixes that are still tied.
    """
    order = np.argsort(symbols, kind="stable")
    slots, keys, rank = np.arange(len(order)), symbols[order], np.zeros(len(order), dtype=np.int64)
    levels, width = [], 1
    while True:
        new = np.ones(len(keys), dtype=bool)
        new[1:] = keys[1:] != keys[:-1]
        group = np.flatnonzero(new)
        rank = rank.copy()
        rank[order[slots]] = slots[np.repeat(group, np.diff(np.append(group, len(keys))))]
        levels.append(rank)
        tied = ~new
        tied[:-1] |= ~new[1:]
        slots = slots[tied]
        if not len(slots):
            return order, levels
        at = order[slots]
        after = at + width
        follow = np.where(after < len(rank), rank[np.minimum(after, len(rank) - 1)], -1)
        keys = rank[at] * (len(rank) + 1) + follow + 1
        resort = np.argsort(keys, kind="stable")
        order[slots], keys = at[resort], keys[resort]
        width *= 2


def shared_length(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, backwards: bool = False) -> np.ndarray:
    """How many symbols from places ``a`` and ``b`` on are equal, or before them; ``b`` are the later places."""
    length = np.zeros(len(a), dtype=np.int64)
    for step, level in reversed(list(enumerate(levels))):
        move = -(length + (1 << step)) if backwards else length
        length += _equal(level, a + move, b + move).astype(np.int64) << step
    return length


def _ranges(common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Borders between suffixes that share words, and the ranges on both sides that share as many.

    ``common[k]`` words are shared by suffixes ``k - 1`` and ``k``. For each
    border ``k`` the left range starts at ``left`` and ends before ``k``, the
    right one starts at ``k`` and ends before ``right``.
    """
    values = common.tolist()
    left, right, open_ = [0] * len(values), [len(values)] * len(values), []
    for k, value in enumerate(values):
        while open_ and values[open_[-1]] > value:
            right[open_.pop()] = k
        left[k] = open_[-1] if open_ else 0
        open_.append(k)
    border = np.flatnonzero(common)
    return border, np.array(left)[border], np.array(right)[border]


def _squares(order: np.ndarray, position: np.ndarray, common: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Starts and half-lengths of the squares that do not continue to the right."""
    border, left, right = _ranges(common)
    left_smaller = border - left <= right - border
    start, size = np.where(left_smaller, left, border), np.where(left_smaller, border - left, right - border)
    other, other_end = np.where(left_smaller, border, left), np.where(left_smaller, right, border)
    done = np.concatenate([[0], np.cumsum(size)])
    row = 0
    while row < len(border):
        end = max(row + 1, int(np.searchsorted(done, done[row] + PLACES_AT_ONCE, side="right")) - 1)
        own = np.repeat(np.arange(row, end), size[row:end])
        place = order[start[own] + np.arange(len(own)) - (done[own] - done[row])]
        depth = common[border[own]]
        for partner, first in ((place + depth, place), (place - depth, place - depth)):
            inside = (partner >= 0) & (partner < len(order))
            at = position[np.where(inside, partner, 0)]
            found = inside & (other[own] <= at) & (at < other_end[own])
            yield first[found], depth[found]
        row = end


def find_runs(words: Words, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of every run, as places in ``words``, ordered by start and period.

    A run has ``min_words`` words or more and three periods or more, and
    neither neighbouring word continues it.
    """
    text = words.text_of_word()
    own = mix(words.hash + mix(text.astype(np.uint64))) if len(text) else words.hash
    # Shifted by its period a run still covers two thirds of itself, so texts without such a repeated phrase have none.
    phrases, first = sequences(words, -(-min_words * (REPEATS - 1) // REPEATS))
    phrase_text = np.repeat(np.arange(len(words.count)), np.diff(first))
    keys = np.argsort(mix(phrases + mix(phrase_text.astype(np.uint64)))) if len(phrases) else np.zeros(0, np.int64)
    twice = (phrases[keys][1:] == phrases[keys][:-1]) & (phrase_text[keys][1:] == phrase_text[keys][:-1])
    repeating = np.zeros(len(words.count), dtype=bool)
    repeating[phrase_text[keys][1:][twice]] = True
    place = np.flatnonzero(repeating[text])
    if not len(place):
        return (np.zeros(0, dtype=np.int64),) * 3

    order, levels = suffix_array(own[place])
    before, after = np.minimum(order[:-1], order[1:]), np.maximum(order[:-1], order[1:])
    common = np.concatenate([[0], shared_length(levels, before, after)])
    starts, periods = (np.concatenate(x) for x in zip(*_squares(order, levels[-1], common)))
    end = starts + 2 * periods
    start = starts - shared_length(levels, starts, starts + periods, backwards=True)
    long = end - start >= np.maximum(min_words, REPEATS * periods)
    start, end, periods = start[long], end[long], periods[long]
    # A run is also found with multiples of its period; the smallest is kept.
    by = np.lexsort((periods, end, start))
    start, end, periods = start[by], end[by], periods[by]
    new = np.ones(len(start), dtype=bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, periods = start[new], end[new], periods[new]
    by = np.lexsort((periods, start))
    return place[start[by]], place[end[by] - 1] + 1, periods[by]


def collapse_runs(docs: DataFrame, min_words: int = 24, text: str = "text") -> DataFrame:
    """Find the periodic runs of every text and cut each down to one period.

    Returns each row of ``docs`` as ``row``, with ``runs``, an array of
    (start, length, period) in words from 0, and ``collapsed``, the words that
    are left joined by single spaces. A word goes if any run holds it after
    its first period. A NULL or empty text has no runs and collapses to ''.
    Repeated rows are treated alike, and an empty table gives no rows.
    """
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(begin, TEXTS_AT_ONCE)
                words = words_of(part.column(1))
                start, end, period = find_runs(words, min_words)
                owner = np.searchsorted(words.first, start, side="right") - 1
                change = np.zeros(len(words.hash) + 1, dtype=np.int64)
                np.add.at(change, start + period, 1)
                np.add.at(change, end, -1)
                keep = np.cumsum(change[:-1]) == 0
                left = []
                touched = set(owner.tolist())
                for i, value in enumerate(part.column(1)):
                    own = (value.as_py() or "").encode().split()  # bytes are split at ASCII white space only
                    if i in touched:
                        own = [own[j] for j in np.flatnonzero(keep[words.first[i]:words.first[i + 1]])]
                    left.append(b" ".join(own).decode())
                runs = pa.StructArray.from_arrays(
                    [pa.array(start - words.first[owner]), pa.array(end - start), pa.array(period)], names=["start", "length", "period"])
                ends = np.searchsorted(owner, np.arange(len(part) + 1))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), runs), pa.array(left, pa.string())],
                    names=["row", "runs", "collapsed"])

    rows = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    return rows.mapInArrow(collapse, f"row {rows.schema['row'].dataType.simpleString()}, "
                                     "runs array<struct<start:long,length:long,period:long>>, collapsed string")
