"""Toxicity severity by cumulative-link ordinal regression on sparse word counts.

One weight per word is shared by all severity thresholds: with score ``eta``
and ordered thresholds ``t[0] < t[1] < ...``, the probability that a text is
worse than grade ``k`` is ``sigmoid(eta - t[k])``. Their sum is the expected
severity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.words import PUNCTUATION, words_of

#: A document is toxic when it is likelier than not to be above grade 0.
TOXIC_PROBABILITY = 0.5


@dataclass
class SeverityModel:
    #: Word hashes in ascending order, their weights, and the thresholds between grades.
    terms: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray


def _term_counts(texts: pa.Array, terms: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, word) pairs with their counts; of ``terms`` only, as indexes, if given."""
    words = words_of(texts, PUNCTUATION, fold_case=True)
    owner, word = words.text_of_word(), words.hash
    if terms is not None:
        maybe = np.zeros(1 << 16, dtype=bool)
        maybe[(terms & np.uint64(0xFFFF)).astype(np.int64)] = True
        hit = np.flatnonzero(maybe[(word & np.uint64(0xFFFF)).astype(np.int64)])
        at = np.minimum(np.searchsorted(terms, word[hit]), max(len(terms) - 1, 0))
        known = terms[at] == word[hit] if len(terms) else np.zeros(len(hit), dtype=bool)
        owner, word = owner[hit[known]], at[known]
    order = np.lexsort((word, owner))
    owner, word = owner[order], word[order]
    new = np.ones(len(word), dtype=bool)
    new[1:] = (word[1:] != word[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    return owner[first], word[first], np.diff(np.append(first, len(word)))


def telling_terms(owner: np.ndarray, word: np.ndarray, toxic: np.ndarray, max_terms: int,
                  min_rows: int = 5, min_chi2: float = 25.0) -> tuple[np.ndarray, np.ndarray]:
    """Words whose presence depends on ``toxic`` (chi-squared), and whether each is usual in toxic rows."""
    terms, at = np.unique(word, return_inverse=True)
    seen = np.bincount(at, minlength=len(terms)).astype(float)
    bad = np.bincount(at, weights=toxic[owner], minlength=len(terms))
    share, n = toxic.mean(), len(toxic)
    expected = seen * share
    chi2 = (bad - expected) ** 2 / np.maximum(expected * (1 - share) * (1 - seen / n), 1e-9)
    chi2[seen < min_rows] = 0
    best = np.argsort(-chi2, kind="stable")[:max_terms]
    best = np.sort(best[chi2[best] >= min_chi2])
    return terms[best], bad[best] > expected[best]


def fit_cumulative_link(x: np.ndarray, grade: np.ndarray, levels: int, l2: float = 1e-4,
                        steps: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Maximum-likelihood weights and ordered thresholds for grades 0 to ``levels - 1``."""
    above = np.array([(grade > k).mean() for k in range(levels - 1)]).clip(1e-3, 1 - 1e-3)
    start = np.log(1 / above - 1)
    gaps = np.log(np.maximum(np.diff(start), 1e-2))
    values = np.concatenate([np.zeros(x.shape[1]), start[:1], gaps])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    rows = np.arange(len(grade))
    for step in range(1, steps + 1):
        weights, first, gaps = values[:x.shape[1]], values[x.shape[1]], np.exp(values[x.shape[1] + 1:])
        thresholds = first + np.concatenate([[0], np.cumsum(gaps)])
        worse = 1 / (1 + np.exp(-np.clip((x @ weights)[:, None] - thresholds, -35, 35)))
        edges = np.column_stack([np.ones(len(grade)), worse, np.zeros(len(grade))])
        upper, lower = edges[rows, grade], edges[rows, grade + 1]
        of_score = upper + lower - 1  # gradient of -log(upper - lower)
        slope = np.zeros_like(edges)
        density = np.maximum(upper - lower, 1e-12)
        slope[rows, grade] += upper * (1 - upper) / density
        slope[rows, grade + 1] -= lower * (1 - lower) / density
        of_threshold = slope[:, 1:-1].mean(axis=0)
        later = np.cumsum(of_threshold[::-1])[::-1]
        gradient = np.concatenate([x.T @ of_score / len(grade) + l2 * weights, later[:1], later[1:] * gaps])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        values = values - 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    first, gaps = values[x.shape[1]], np.exp(values[x.shape[1] + 1:])
    return values[:x.shape[1]], first + np.concatenate([[0], np.cumsum(gaps)])


def fit_severity(docs: DataFrame, labels: DataFrame, max_rows: int = 10_000, max_terms: int = 400,
                 text: str = "text", key: str = "doc_id", toxic: str = "toxic") -> SeverityModel:
    """Fit on at most ``max_rows`` labelled documents, those with the smallest key hashes.

    Labels above 1 are taken as severity grades. Where labels only say yes or
    no, toxic documents are graded by how often they use the words that set
    toxic documents apart: up to their median 1, beyond it 2. Labels that are
    NULL are left out; without any toxic row every text scores 0.
    """
    sample = (labels.where(F.col(toxic).isNotNull()).select(key, F.col(toxic).cast("int").alias("_grade"))
              .orderBy(F.xxhash64(key), key, "_grade").limit(max_rows))
    rows = docs.select(key, F.col(text).alias("_text")).join(F.broadcast(sample), key).select("_text", "_grade").toArrow()
    grade = rows.column("_grade").to_numpy().astype(np.int64).clip(0)
    nothing = SeverityModel(np.zeros(0, np.uint64), np.zeros(0), np.full(2, np.inf))
    if not len(grade) or not grade.any():
        return nothing
    found = []
    for start in range(0, len(grade), 500):
        owner, word, count = _term_counts(rows.column("_text").slice(start, 500))
        found.append((owner + start, word, count))
    owner, word, count = (np.concatenate(part) for part in zip(*found))
    terms, of_toxic = telling_terms(owner, word, (grade > 0).astype(float), max_terms)
    if not len(terms):
        return nothing
    at = np.minimum(np.searchsorted(terms, word), len(terms) - 1)
    known = terms[at] == word
    owner, at, count = owner[known], at[known], count[known]
    if grade.max() == 1:
        uses = np.bincount(owner, weights=count * of_toxic[at], minlength=len(grade))
        grade = np.where(grade == 1, 1 + (uses > np.median(uses[grade == 1])), 0)
    x = np.zeros((len(grade), len(terms)))
    x[owner, at] = np.log1p(count)
    weights, thresholds = fit_cumulative_link(x, grade, int(grade.max()) + 1)
    return SeverityModel(terms, weights, thresholds)


def grade_probabilities(model: SeverityModel, texts: pa.Array) -> np.ndarray:
    """Per text, the probability of a severity above grade 0, above grade 1, and so on."""
    owner, term, count = _term_counts(texts, model.terms)
    score = np.bincount(owner, weights=np.log1p(count) * model.weights[term], minlength=len(texts))
    return 1 / (1 + np.exp(np.clip(model.thresholds - score[:, None], -500, 500)))


def score_severity(docs: DataFrame, model: SeverityModel, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per document: ``key``, ``expected_severity``, its likeliest ``grade`` and ``toxic``.

    Every text is read whole. A NULL or empty text has no toxic word and
    scores as such. Other columns are not read.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            above = grade_probabilities(model, batch.column(1))
            edges = np.column_stack([np.ones(len(above)), above, np.zeros(len(above))])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(above.sum(axis=1)),
                 pa.array((edges[:, :-1] - edges[:, 1:]).argmax(axis=1).astype(np.int32)),
                 pa.array(above[:, 0] >= TOXIC_PROBABILITY)],
                names=[key, "expected_severity", "grade", "toxic"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        score, f"`{key}` {kind}, expected_severity double, grade int, toxic boolean")


def drop_toxic(docs: DataFrame, model: SeverityModel, text: str = "text") -> DataFrame:
    """``docs`` without its toxic documents; rows pass through unchanged, with no shuffle."""
    at = docs.columns.index(text)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = grade_probabilities(model, batch.column(at))[:, 0] >= TOXIC_PROBABILITY
            yield batch.filter(pa.array(~toxic))

    return docs.mapInArrow(keep, docs.schema)


def document_severity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity severity of every document, learned from the labelled ones."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return score_severity(docs, fit_severity(docs, spark.read.parquet(f"{root}/labels.parquet")))
