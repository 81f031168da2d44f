"""Quality rules as a cascade: the rule that rejects most for its cost comes first.

Every document is measured: words, symbols, repeated lines and repeated
phrases. Further rules then run one after another, each only on the texts
that all rules before it passed. Their order is learned: every task times all
rules on the first documents it reads and counts what each rejects, and the
rules are sorted by rejections per second. A document passes if no rule
rejects it, so the order changes the time taken and never the verdict.
"""

from __future__ import annotations

import time
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.words import PUNCTUATION, WHITE_SPACE, Words, mix, sequences, text_buffer, words_of

#: Texts handled at a time, which bounds the memory for their words.
TEXTS_AT_ONCE = 500
PHRASE_WORDS = 8

_BYTE = np.arange(256)
_SYMBOL = np.isin(_BYTE, list(b"#*$%&|<>"))
_UPPER, _LOWER, _DIGIT = ((_BYTE >= lo) & (_BYTE <= hi) for lo, hi in (b"AZ", b"az", b"09"))
_NEW_LINE = _BYTE == 10
#: The first byte of each character; UTF-8 continuation bytes are 10xxxxxx.
_CHARACTER = (_BYTE & 0xC0) != 0x80


def _each(texts: pa.Array) -> Iterator[np.ndarray]:
    data, bounds = text_buffer(texts)
    return (data[a:b] for a, b in zip(bounds[:-1], bounds[1:]))


def _count(texts: pa.Array, kind: np.ndarray) -> np.ndarray:
    """Bytes of a kind in each text."""
    return np.array([np.count_nonzero(kind[text]) for text in _each(texts)], dtype=np.int64)


def _lines(texts: pa.Array) -> Iterator[list[bytes]]:
    """The lines of each text that hold a word, without surrounding spaces."""
    return ([line for part in text.tobytes().split(b"\n") if (line := part.strip())] for text in _each(texts))


def _share_of_lines(texts: pa.Array, test: Callable[[bytes], bool]) -> np.ndarray:
    return np.array([sum(map(test, lines)) / max(len(lines), 1) for lines in _lines(texts)])


def _has(words: Words, gap: np.ndarray) -> np.ndarray:
    """Whether each word holds a byte outside ``gap``."""
    if not len(words.start):
        return np.zeros(0, dtype=bool)
    base = words.start[0]
    running = np.concatenate([[0], np.cumsum(~gap[words.data[base:words.end[-1]]])])
    return running[words.end - base] > running[words.start - base]


def _per_text(words: Words, mask: np.ndarray) -> np.ndarray:
    """How many words of each text ``mask`` marks."""
    return np.diff(np.concatenate([[0], np.cumsum(mask)])[words.first])


@dataclass(frozen=True)
class Rule:
    """A named test that says which of some texts to reject."""

    name: str
    rejects: Callable[[pa.Array], np.ndarray]


def many_symbols(texts: pa.Array) -> np.ndarray:
    """More than one of ``#*$%&|<>`` to ten words."""
    return 10 * _count(texts, _SYMBOL) > words_of(texts).count


def few_wordlike(texts: pa.Array) -> np.ndarray:
    """More than a fifth of the words have no letter or digit."""
    words = words_of(texts)
    return 5 * _per_text(words, ~_has(words, PUNCTUATION)) > words.count


def stuttering(texts: pa.Array) -> np.ndarray:
    """More than a third of the words repeat the word before them."""
    words = words_of(texts)
    again = np.zeros(len(words.hash), dtype=bool)
    again[1:] = words.hash[1:] == words.hash[:-1]
    again[words.first[:-1][words.count > 0]] = False
    return 3 * _per_text(words, again) > words.count


def shouting(texts: pa.Array) -> np.ndarray:
    """More than half of the letters A to Z are capitals."""
    return _count(texts, _UPPER) > _count(texts, _LOWER)


def mostly_digits(texts: pa.Array) -> np.ndarray:
    """More than half of the characters are digits."""
    return 2 * _count(texts, _DIGIT) > _count(texts, _CHARACTER)


def repeated_lines(texts: pa.Array) -> np.ndarray:
    """More than half of the lines repeat an earlier one."""
    return np.array([2 * (len(lines) - len(set(lines))) > len(lines) for lines in _lines(texts)], dtype=bool)


def cut_off_lines(texts: pa.Array) -> np.ndarray:
    """More than three lines in ten break off with dots."""
    return _share_of_lines(texts, lambda line: line.endswith((b"...", "…".encode()))) > 0.3


def bullet_points(texts: pa.Array) -> np.ndarray:
    """More than nine lines in ten are bullet points."""
    return _share_of_lines(texts, lambda line: line.startswith((b"- ", b"* ", "•".encode()))) > 0.9


def monotonous(texts: pa.Array) -> np.ndarray:
    """The text compresses to less than a tenth of its size."""
    return np.array([10 * len(zlib.compress(text, 1)) < len(text) for text in _each(texts)], dtype=bool)


RULES = tuple(Rule(test.__name__, test) for test in (
    monotonous, repeated_lines, cut_off_lines, bullet_points, few_wordlike, stuttering, many_symbols, shouting,
    mostly_digits))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(start, TEXTS_AT_ONCE) for batch in batches for start in range(0, len(batch), TEXTS_AT_ONCE))


def rule_statistics(docs: DataFrame, rules: Sequence[Rule] = RULES, sample: int = 200, text: str = "text") -> DataFrame:
    """Seconds and rejections of each rule on the first ``sample`` texts of every task, as (rule, seconds, rejected).

    A task stops reading after its share, so the cost follows the number of
    tasks and not the length of the table.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = next((batch.column(0).slice(0, sample) for batch in batches if len(batch)), None)
        if seen is not None:
            rows = []
            for rule in rules:
                began = time.thread_time()
                rejected = int(rule.rejects(seen).sum())
                rows.append((rule.name, time.thread_time() - began, rejected))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["rule", "seconds", "rejected"])

    return (docs.select(text).mapInArrow(measure, "rule string, seconds double, rejected long")
            .groupBy("rule").agg(F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected")))


def ordered_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, sample: int = 200, text: str = "text") -> list[Rule]:
    """``rules`` by falling number of rejections per second; those that reject nothing come last, cheapest first."""
    found = {r.rule: (r.rejected / max(r.seconds, 1e-9), -r.seconds)
             for r in rule_statistics(docs, rules, sample, text).collect()}  # one row per rule
    return sorted(rules, key=lambda rule: found.get(rule.name, (0.0, 0.0)), reverse=True)


def first_rejection(texts: pa.Array, rules: Sequence[Rule], alive: np.ndarray) -> np.ndarray:
    """Per text, the place in ``rules`` of the first that rejects it, or -1; only ``alive`` texts are tested."""
    found = np.full(len(texts), -1)
    left = np.flatnonzero(alive)
    for place, rule in enumerate(rules):
        if not len(left):
            break
        rejected = rule.rejects(texts.take(pa.array(left)))
        found[left[rejected]] = place
        left = left[~rejected]
    return found


def _seen_before(owner: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Masks of the values that occur more than once in their text, and of those that are not the first such."""
    key = mix(values + mix(owner.astype(np.uint64))) if len(values) else values
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    later, shared = np.zeros(len(key), dtype=bool), np.zeros(len(key), dtype=bool)
    later[order[1:][same]] = True
    shared[order[1:][same]] = shared[order[:-1][same]] = True
    return shared, later


def repeated_words(words: Words, phrase: int = PHRASE_WORDS) -> np.ndarray:
    """Per text, the words inside phrases that occur twice or more in it, first occurrences included."""
    hashes, first = sequences(words, phrase)
    counts = np.diff(first)
    owner = np.repeat(np.arange(len(counts)), counts)
    shared, _ = _seen_before(owner, hashes)
    start = (np.arange(len(hashes)) + np.repeat(words.first[:-1] - first[:-1], counts))[shared]
    cover = np.zeros(len(words.hash) + 1, dtype=np.int64)
    np.add.at(cover, start, 1)
    np.add.at(cover, start + phrase, -1)
    return _per_text(words, np.cumsum(cover[:-1]) > 0)


def repeated_line_count(texts: pa.Array) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line exactly."""
    lines = words_of(texts, _NEW_LINE)
    filled = _has(lines, WHITE_SPACE)
    owner = lines.text_of_word()[filled]
    _, later = _seen_before(owner, lines.hash[filled])
    return np.bincount(owner[later], minlength=len(texts))


def judge_quality(docs: DataFrame, rules: Sequence[Rule] = RULES, min_words: int = 20, max_repeated: int = 30,
                  sample: int = 200, text: str = "text") -> DataFrame:
    """Measure every document and name the first quality rule that rejects it.

    Returns each row of ``docs`` as ``row``, with ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` and
    ``rejected_by``. ``base_failed`` marks texts of fewer than ``min_words``
    words and those with over ``max_repeated`` percent of them in repeated
    phrases; they skip the other rules. ``rejected_by`` is NULL for a
    document that every rule passes. If several would reject it, the one that
    the learned order puts first is named.

    A NULL text has no words, so it fails like an empty one. Repeated rows
    are judged alike, each for itself, and an empty table gives no rows.
    """
    order = ordered_rules(docs, rules, sample, text)
    names = pa.array([rule.name for rule in order], pa.string())
    columns = ["row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "rejected_by"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            texts = part.column(1)
            words = words_of(texts)
            repeated = repeated_words(words)
            failed = (words.count < min_words) | (100 * repeated > max_repeated * words.count)
            place = first_rejection(texts, order, ~failed)
            yield pa.RecordBatch.from_arrays([
                part.column(0), pa.array(words.count), pa.array(_count(texts, _CHARACTER & ~WHITE_SPACE)),
                pa.array(_count(texts, _SYMBOL)), pa.array(repeated_line_count(texts)), pa.array(repeated),
                pa.array(failed), names.take(pa.array(place, mask=place < 0))], names=columns)

    rows = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    measures = ", ".join(f"{c} long" for c in columns[1:6])
    return rows.mapInArrow(judge, f"row {rows.schema['row'].dataType.simpleString()}, {measures}, "
                                  "base_failed boolean, rejected_by string")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of every document, and whether it is kept."""
    judged = judge_quality(spark.read.parquet(f"{root}/documents.parquet"))
    return judged.select(
        F.col("row.doc_id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("base_failed") & F.col("rejected_by").isNull()).alias("kept"))
