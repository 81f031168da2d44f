"""Language identification with bit-sliced Bloom filters of character n-grams.

One table of bit masks holds the Bloom filters of all languages: bit ``l`` of
a slot belongs to language ``l``, so the AND of an n-gram's slots returns all
languages that contain it at once. A text's n-grams are counted per language,
each count is corrected for the filter's false positives, and the language
that explains most of the text wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.words import BLOCK_BYTES, MULTIPLIER, mix, text_buffer

UNDETERMINED = "und"
#: N-grams are this many consecutive letters (or word edges) in UTF-8 bytes.
NGRAM_BYTES = 4
SLOT_BITS = 19
PROBES = 2

#: Letters fold to lower case, every other ASCII byte to one word edge.
_FOLD = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256)],
                 dtype=np.uint8)


@dataclass
class LanguageModel:
    languages: list[str]
    #: One byte column per eight languages, ``2 ** SLOT_BITS`` rows.
    slots: np.ndarray
    #: Share of n-grams outside a language that its filter still accepts.
    false_positive: np.ndarray
    #: Index of the language with the most labelled rows.
    most_usual: int = 0


def _ngrams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """N-gram codes of the texts in ``data`` and the index of each one's text.

    Runs of word edges count once, and an n-gram never leaves its text.
    """
    folded = _FOLD[data]
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    keep = np.ones(len(folded), dtype=bool)
    keep[1:] = (folded[1:] != 32) | (folded[:-1] != 32) | (owner[1:] != owner[:-1])
    folded, owner = folded[keep].astype(np.uint64), owner[keep]
    n = len(folded) - NGRAM_BYTES + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    codes = np.zeros(n, dtype=np.uint64)
    for j in range(NGRAM_BYTES):
        codes = (codes << np.uint64(8)) | folded[j:j + n]
    inside = owner[:n] == owner[NGRAM_BYTES - 1:]
    return codes[inside], owner[:n][inside]


def _probes(codes: np.ndarray) -> list[np.ndarray]:
    h = codes * MULTIPLIER
    return [(h >> np.uint64(64 - SLOT_BITS * (i + 1))).astype(np.int64) & ((1 << SLOT_BITS) - 1)
            for i in range(PROBES)]


def _padded(text: str) -> bytes:
    return f" {text} ".encode()


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                  max_rows: int = 6000, min_lift: float = 4.0, min_count: int = 3) -> LanguageModel:
    """Learn one filter per language from at most ``max_rows`` labelled rows.

    The rows are those with the smallest hashes of ``key``, so the sample is
    the same on every run. An n-gram enters a language's filter when it makes
    up at least ``1 / min_lift`` of the share it has in the language where it
    is most usual, and was seen there ``min_count`` times or more.
    """
    rows = (labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
            .select(F.xxhash64(F.col(key).cast("string")).alias("order"), F.col(lang).alias("lang"),
                    F.col(text).alias("text"))
            .orderBy("order", "lang", "text").limit(max_rows).toArrow())
    langs, texts = rows.column("lang").to_pylist(), rows.column("text").to_pylist()
    languages = sorted(set(langs))
    slots = np.zeros((1 << SLOT_BITS, max(1, -(-len(languages) // 8))), dtype=np.uint8)
    if not languages:
        return LanguageModel(languages, slots, np.zeros(0))
    found = []
    for language in languages:
        data = np.frombuffer(b"".join(_padded(t) for t, k in zip(texts, langs) if k == language), dtype=np.uint8)
        codes, counts = np.unique(_ngrams(data, np.array([0, len(data)]))[0], return_counts=True)
        found.append((codes, counts, counts / max(1, counts.sum())))
    all_codes = np.unique(np.concatenate([f[0] for f in found]))
    usual = np.zeros(len(all_codes))
    for codes, _, share in found:
        at = np.searchsorted(all_codes, codes)
        usual[at] = np.maximum(usual[at], share)
    for i, (codes, counts, share) in enumerate(found):
        held = codes[(counts >= min_count) & (share * min_lift >= usual[np.searchsorted(all_codes, codes)])]
        for probe in _probes(held):
            slots[np.unique(probe), i // 8] |= np.uint8(1 << (i % 8))
    filled = np.array([(slots[:, i // 8] >> (i % 8) & 1).mean() for i in range(len(languages))])
    return LanguageModel(languages, slots, filled ** PROBES, int(np.argmax([langs.count(k) for k in languages])))


def _evidence(model: LanguageModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of each text per language, less the expected false positives, and in all."""
    data, bounds = text_buffer(texts)
    hits = np.zeros((len(texts), model.slots.shape[1] * 8))
    total = np.zeros(len(texts))
    bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(float)
    # Long texts are read in pieces, short ones several at a time.
    cuts = np.unique(np.concatenate([bounds, np.arange(bounds[0], bounds[-1], BLOCK_BYTES)]))
    lo = 0
    while lo < len(cuts) - 1:
        hi = max(lo + 1, int(np.searchsorted(cuts, cuts[lo] + BLOCK_BYTES, side="right")) - 1)
        pieces = cuts[lo:hi + 1]
        owners = np.searchsorted(bounds, pieces[:-1], side="right") - 1
        codes, piece = _ngrams(data[pieces[0]:pieces[-1]], pieces - pieces[0])
        total += np.bincount(owners[piece], minlength=len(texts))
        slots = _probes(codes)
        for plane in range(model.slots.shape[1]):
            languages = np.bitwise_and.reduce([model.slots[s, plane] for s in slots])
            counts = np.bincount(piece * 256 + languages, minlength=256 * (len(pieces) - 1))
            np.add.at(hits, (owners, slice(plane * 8, plane * 8 + 8)), counts.reshape(-1, 256) @ bits)
        lo = hi
    hits = hits[:, :len(model.languages)]
    return np.clip((hits - total[:, None] * model.false_positive) / (1 - model.false_positive), 0, None), total


def predict(model: LanguageModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The language of each text, and the share of its n-grams found in that language.

    A text that is NULL or has no letter is ``und`` with score 0, and so is
    every text under a model without languages. A text too short for an
    n-gram, or with none known, gets the most usual language and score 0.
    Equal counts go to the language that comes first in the alphabet.
    """
    lettered = pc.match_substring_regex(texts.cast(pa.large_string()), r"\p{L}").fill_null(False)
    lettered = lettered.to_numpy(zero_copy_only=False)
    if not model.languages:
        return np.full(len(texts), UNDETERMINED, dtype=object), np.zeros(len(texts))
    real, total = _evidence(model, texts)
    best = np.where(real.any(axis=1), real.argmax(axis=1), model.most_usual)
    score = np.minimum(real[np.arange(len(best)), best] / np.maximum(total, 1), 1)
    names = np.array(model.languages, dtype=object)[best]
    return np.where(lettered, names, UNDETERMINED), np.where(lettered, score, 0.0)


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text", key: str = "doc_id",
                       ) -> DataFrame:
    """One row per document: ``key``, ``lang_pred`` and ``score``. Other columns are not read."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = predict(model, batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores)],
                                             names=[key, "lang_pred", "score"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(score, f"`{key}` {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones.

    Documents whose ``crc32(doc_id) % 4`` is 2 are held out of the fit, so
    that accuracy can be measured on them.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_languages(docs.where(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
