"""SentencePiece encoding with several distinct sampled segmentations per text, and decoding.

A text can be cut into vocabulary pieces in very many ways. Perturbing the
log-probability of each way with Gumbel noise and taking the ``k`` largest
draws ``k`` different ones without replacement. A top-down A* search finds
them without listing them: a node stands for all segmentations that begin
alike, its noisy maximum bounds theirs, and the best open node is always
refined next.

Noise is kept as exponential arrival times, ``-log(time)`` being the perturbed
log-probability, and comes from a hash of the row's key, so every run samples
the same. Texts are worked in batches: each different word of a batch gets its
lattice once, all lattices are built together with array operations, and the
paths of all texts are drawn side by side.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from strata.llm.words import MULTIPLIER, mix

SPACE = "▁"
#: No piece crosses into another of these units: a space with its word, a word, or other white space.
UNIT = re.compile(rf" [^ \t\n\r{SPACE}]*|[^ \t\n\r{SPACE}]+|[\t\n\r{SPACE}]")
#: A batch of texts ends with the one that takes it over this many characters.
BATCH_CHARACTERS = 1_000_000
SLOT_SHIFT = np.uint64(44)


class Lattice(NamedTuple):
    """Places in units of text and the pieces that fit there.

    The options of place ``i`` are ``first[i]`` to ``first[i + 1]``. Each has
    the log-probability that a segmentation which has come to the place goes on
    with it, and the place ``after`` it, or -1 where the unit ends.
    """

    first: np.ndarray
    log_p: np.ndarray
    after: np.ndarray


class Path(NamedTuple):
    """One way through the units of a text: an option and its unit for every step."""

    options: np.ndarray
    units: np.ndarray
    log_p: float
    inclusion: float


def _uniform(seed: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Numbers between 0 and 1 that depend on ``seed`` and ``place`` alone."""
    return ((mix(seed + place.astype(np.uint64) * MULTIPLIER) >> np.uint64(11)).astype(float) + 0.5) * 2.0 ** -53


def _walk(lattice: Lattice, p: np.ndarray, place: np.ndarray, seed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Draw a way to the end of its unit from every ``place``; returns walkers and options in order."""
    walker, walkers, options = np.arange(len(place)), [], []
    while len(walker):
        option, rest = lattice.first[place], _uniform(seed[walker], place)
        last = lattice.first[place + 1] - 1
        left = np.arange(len(option))
        while True:  # the option whose share of the unit interval holds the number
            left = left[(rest[left] >= p[option[left]]) & (option[left] < last[left])]
            if not len(left):
                break
            rest[left] -= p[option[left]]
            option[left] += 1
        walkers.append(walker)
        options.append(option)
        place = lattice.after[option]
        walker, place = walker[place >= 0], place[place >= 0]
    if not walkers:
        return (np.zeros(0, dtype=np.int64),) * 2
    order = np.argsort(walkers := np.concatenate(walkers), kind="stable")
    return walkers[order], np.concatenate(options)[order]


class _Search:
    """The open nodes of one text: the paths that leave a found one at a step, by log arrival time."""

    def __init__(self, seed: int):
        self.seed, self.found, self.times, self.barred = seed, [], [], {}
        self.node, self.time = None, float(np.log(-np.log(self.noise(0, np.zeros(1)))[0]))

    def noise(self, kind: int, at: np.ndarray) -> np.ndarray:
        return _uniform(mix(np.uint64(self.seed) + np.uint64(3 * len(self.found) + kind)), at)

    def add(self, lattice: Lattice, p: np.ndarray, options: np.ndarray, units: np.ndarray) -> None:
        """Take in the path that arrived at ``time`` and open the nodes along it."""
        begun = 0 if self.node is None else self.node[1]
        log_p = lattice.log_p[options]
        prefix = np.cumsum(log_p) - log_p
        waits = np.log(-np.log(self.noise(1, np.arange(len(options)))))
        with np.errstate(divide="ignore"):
            times = np.logaddexp(self.time, waits - prefix - np.log(1 - p[options]))
            if self.node is not None:
                # What is left of the node that this path came from.
                times[:begun + 1] = np.inf
                self.barred[self.node].append(int(options[begun]))
                others = self.others(lattice, p)[1].sum()
                self.times[self.node[0]][begun] = np.logaddexp(self.time, waits[begun] - prefix[begun] - np.log(others))
        self.found.append((options, units, float(log_p.sum())))
        self.times.append(times)

    def others(self, lattice: Lattice, p: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The options at the current node that no found path has taken, and their probabilities."""
        barred = self.barred[self.node]
        place = np.searchsorted(lattice.first, barred[0], side="right") - 1
        options = np.array([i for i in range(lattice.first[place], lattice.first[place + 1]) if i not in barred], dtype=np.int64)
        return options, p[options]

    def next_node(self) -> bool:
        """Go to the node that arrives first; false if there is none."""
        self.time, path = min((float(times.min()), i) for i, times in enumerate(self.times))
        if self.time == np.inf:
            return False
        self.node = path, int(self.times[path].argmin())
        self.barred.setdefault(self.node, [int(self.found[path][0][self.node[1]])])
        return True

    def branch(self, lattice: Lattice, p: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The steps up to the current node and one that was not taken there, as options and units."""
        options, units, _ = self.found[self.node[0]]
        step = self.node[1]
        free, share = self.others(lattice, p)
        total = np.cumsum(share)
        chosen = free[min(int(np.searchsorted(total, self.noise(2, np.zeros(1))[0] * total[-1], side="right")), len(free) - 1)]
        return np.append(options[:step], chosen), units[:step + 1]


def sample_paths(lattice: Lattice, texts: Sequence[np.ndarray], k: int, seeds: Sequence[int]) -> list[list[Path]]:
    """Up to ``k`` different paths for every text, drawn without replacement.

    A text is given by the first place of each of its units. ``inclusion`` is
    the chance of a path to be among the ``k``, given how early the next one
    would have come. Fewer paths are returned if there are no more.
    """
    p = np.exp(lattice.log_p)
    searches = [_Search(seed) for seed in seeds]
    active, nothing = [i for i, units in enumerate(texts) if len(units)], np.zeros(0, dtype=np.int64)
    for number in range(k):
        begun = {i: searches[i].branch(lattice, p) if number else (nothing, nothing) for i in active}
        # Each text goes on from where it branched, and through all later units.
        places, units = [], []
        for i in active:
            options, done = begun[i]
            after = lattice.after[options[-1:]]
            unit = int(done[-1]) + 1 if number else 0
            places += [after[after >= 0], texts[i][unit:]]
            units.append(np.concatenate([done[-1:][after >= 0], np.arange(unit, len(texts[i]))]))
        if not active:
            break
        sizes = [len(u) for u in units]
        own = np.repeat(np.array([mix(np.uint64(searches[i].seed) + np.uint64(number))[0] for i in active]), sizes)
        units, places = np.concatenate(units), np.concatenate(places)
        walkers, options = _walk(lattice, p, places, mix(own + units.astype(np.uint64)) if len(units) else own)
        edges = np.searchsorted(walkers, np.concatenate([[0], np.cumsum(sizes)]))
        for i, a, b in zip(active, edges, edges[1:]):
            searches[i].add(lattice, p, np.concatenate([begun[i][0], options[a:b]]), np.concatenate([begun[i][1], units[walkers[a:b]]]))
        active = [i for i in active if searches[i].next_node()]
    return [[Path(options, units, log_p, float(-np.expm1(-np.exp(min(log_p + s.time, 700.0))))) for options, units, log_p in s.found]
            for s in searches]


class Segmenter:
    """Pieces of one model file, which cut texts and join them again.

    The model ranks its pieces without giving probabilities; a piece's is
    taken as inverse to its rank. A character without a piece is spelt in
    bytes, and so is the character that stands for a space, which makes
    decoding exact.
    """

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.log_p = -np.log(np.arange(size) + 2)
        spelt, codes = [b""] * size, {}
        for i in range(size):
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)):
                piece = model.id_to_piece(i).replace(SPACE, " ")
                spelt[i] = piece.encode()
                if " " not in piece[1:]:
                    codes[piece] = i
        for b, i in enumerate(self.byte_ids):
            spelt[i] = bytes([b])
        self.spelt, self.costs = pa.array(spelt, pa.binary()), {piece: (float(self.log_p[i]), i) for piece, i in codes.items()}
        # Everything that a piece begins with, by its hash: the id of the piece that it is, or -1.
        known = {}
        for piece, i in codes.items():
            value = 0
            for end, c in enumerate(piece, 1):
                value = (value * int(MULTIPLIER) + ord(c) + 1) & 0xFFFFFFFFFFFFFFFF
                known[value] = i if end == len(piece) else known.get(value, -1)
        hashes = np.fromiter(known, dtype=np.uint64, count=len(known)) * MULTIPLIER  # spreads short ones
        order = np.argsort(hashes)
        self.hashes, self.found = hashes[order], np.fromiter(known.values(), dtype=np.int64, count=len(known))[order]
        # Where hashes with the same leading bits begin; only a few share them.
        self.begin = np.searchsorted(self.hashes >> SLOT_SHIFT, np.arange(1 << 20, dtype=np.uint64))
        self.crowd = int(np.unique(self.hashes >> SLOT_SHIFT, return_counts=True)[1].max())

    def _row(self, value: np.ndarray) -> np.ndarray:
        """The row of each hash in ``hashes``, or of another one if it is not there."""
        row, last = self.begin[value >> SLOT_SHIFT], len(self.hashes) - 1
        np.minimum(row, last, out=row)
        for _ in range(self.crowd - 1):
            row += (self.hashes[row] < value) & (row < last)
        return row

    def lattice(self, units: Sequence[str]) -> tuple[Lattice, np.ndarray, np.ndarray]:
        """The lattice of all ``units``, the piece id of each option, and the first place of each unit.

        The id of a character spelt in bytes is its negative code point.
        """
        code = np.frombuffer("".join(units).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
        sizes = np.array([len(u) for u in units], dtype=np.int64)
        ends = np.repeat(np.cumsum(sizes), sizes)
        at, value, length, parts = np.arange(len(code)), np.zeros(len(code), dtype=np.uint64), 0, []
        while len(at):
            value = value * MULTIPLIER + code[at + length] + np.uint64(1)
            length += 1
            key = value * MULTIPLIER
            row = self._row(key)
            begins = self.hashes[row] == key
            ids = np.where(begins, self.found[row], -1)
            if length == 1:
                ids = np.where(ids < 0, -code.astype(np.int64) - 1, ids)
                parts.append((at, np.full(len(at), 1), ids))
            else:
                parts.append((at[ids >= 0], np.full(np.count_nonzero(ids >= 0), length), ids[ids >= 0]))
            more = begins & (at + length < ends[at])
            at, value = at[more], value[more]
        # Long pieces come first, since they are likeliest and paths are drawn from the front.
        place, length, ids = (np.concatenate(x) for x in zip(*reversed(parts)))
        order = np.argsort(place, kind="stable")
        place, after, ids = place[order], (place + length)[order], ids[order]
        weight = self.log_p[np.maximum(ids, 0)]
        for option in np.flatnonzero(ids < 0):
            weight[option] = self.log_p[self.byte_ids[list(chr(-ids[option] - 1).encode())]].sum()
        first = np.searchsorted(place, np.arange(len(code) + 1))
        # From the ends of all units backwards: the log of the summed probability of all ways to go on.
        ahead, ending = np.zeros(len(code) + 1), after == ends[place]
        after = np.where(ending, len(code), after)
        left = ends[place] - place
        by_left = np.argsort(left.astype(np.uint16) if left.max(initial=0) < 1 << 16 else left, kind="stable")
        steps = np.searchsorted(left[by_left], np.arange(1, left.max(initial=0) + 2))
        for a, b in zip(steps, steps[1:]):
            own = by_left[a:b]
            weight[own] += ahead[after[own]]
            new = np.flatnonzero(np.concatenate([[True], place[own][1:] != place[own][:-1]]))
            total = np.logaddexp.reduceat(weight[own], new)
            ahead[place[own][new]] = total
            weight[own] -= np.repeat(total, np.diff(np.append(new, len(own))))
        return Lattice(first, weight, np.where(ending, -1, after)), ids, np.cumsum(sizes) - sizes

    def sample(self, texts: Sequence[str], k: int, seeds: Sequence[int]) -> list[list[tuple[np.ndarray, float, float]]]:
        """Up to ``k`` different segmentations of each text: ids, log-probability and inclusion score."""
        units = [UNIT.findall(" " + text) for text in texts]
        flat = list(chain.from_iterable(units))
        known = {unit: i for i, unit in enumerate(dict.fromkeys(flat))}
        lattice, ids, begin = self.lattice(list(known))
        begin = begin[np.fromiter(map(known.__getitem__, flat), dtype=np.int64, count=len(flat))]
        own = np.split(begin, np.cumsum([len(u) for u in units])[:-1])
        found = sample_paths(lattice, own, k, seeds)
        spelt = iter(self._with_bytes([ids[path.options] for paths in found for path in paths]))
        return [[(next(spelt), path.log_p, path.inclusion) for path in paths] for paths in found]

    def _with_bytes(self, lists: list[np.ndarray]) -> list[np.ndarray]:
        """Lists of ids in which each character without a piece is replaced by its bytes."""
        ids, ends = np.concatenate(lists), np.cumsum([len(own) for own in lists])
        sizes, bare = np.ones(len(ids), dtype=np.int64), ids < 0
        characters, which = np.unique(ids[bare], return_inverse=True)
        spelt = [self.byte_ids[list(chr(-i - 1).encode())] for i in characters.tolist()]
        if spelt:
            sizes[bare] = np.array([len(own) for own in spelt])[which]
            ids = np.repeat(ids, sizes)
            ids[np.repeat(bare, sizes)] = np.concatenate([spelt[i] for i in which.tolist()])
        return np.split(ids.astype(np.int32), np.concatenate([[0], np.cumsum(sizes)])[ends[:-1]])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts that lists of ids spell, exactly as they were encoded; NULL stays NULL."""
        sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
        flat = self.spelt.take(ids.flatten())
        spelt = np.frombuffer(flat.buffers()[2] or b"", dtype=np.uint8)
        ends = np.concatenate([[0], np.cumsum(pc.binary_length(flat).to_numpy())])[np.concatenate([[0], np.cumsum(sizes)])]
        # The first character of each text only marks its start.
        body = np.ones(ends[-1], dtype=bool)
        body[ends[:-1][sizes > 0]] = False
        ends[1:] -= np.cumsum(sizes > 0)
        texts = pa.Array.from_buffers(pa.string(), len(ids), [
            None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(spelt[:len(body)][body])])
        return pc.if_else(ids.is_valid(), texts, pa.scalar(None, pa.string()))


def _batches(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """Rows whose texts have about BATCH_CHARACTERS together."""
    total = np.cumsum(pc.fill_null(pc.utf8_length(batch.column(column)), 0).to_numpy() + 1)
    start = 0
    while start < len(batch):
        end = int(np.searchsorted(total, (total[start - 1] if start else 0) + BATCH_CHARACTERS)) + 1
        yield batch.slice(start, end - start)
        start = end


def sample_segmentations(docs: DataFrame, model_file: str, k: int = 2, text: str = "text", key: str = "doc_id",
                         decoded: bool = False) -> DataFrame:
    """Up to ``k`` different segmentations of every whole text.

    Per sample: ``key``, ``sample`` (from 0), ``ids``, ``log_prob`` and
    ``inclusion``, and with ``decoded`` also the text that the ids spell. The
    model file must be readable on every executor. An empty or NULL text has
    its one segmentation: the mark of its start. Rows with equal keys and
    texts sample alike. Other columns are not read.
    """
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = Segmenter(model_file)
        for batch in batches:
            for part in _batches(batch, 2):
                found = segmenter.sample([t or "" for t in part.column(2).to_pylist()], k, part.column(1).to_pylist())
                number = np.array([len(own) for own in found])
                ids, log_p, inclusion = zip(*(sample for own in found for sample in own))
                ids = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, ids)]), pa.int32()), pa.array(np.concatenate(ids)))
                row = np.repeat(np.arange(len(part)), number)
                columns = [part.column(0).take(pa.array(row)), pa.array(np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number), pa.int32()),
                           ids, pa.array(log_p), pa.array(inclusion)]
                names = [key, "sample", "ids", "log_prob", "inclusion"]
                yield pa.RecordBatch.from_arrays(columns + [segmenter.decode(ids)] * decoded, names=names + ["decoded"] * decoded)

    kind = docs.schema[key].dataType.simpleString()
    seed = F.shiftrightunsigned(F.xxhash64(F.col(key).cast("string")), 2)
    return docs.select(key, seed.alias("_seed"), text).mapInArrow(
        sample, f"`{key}` {kind}, sample int, ids array<int>, log_prob double, inclusion double" + ", decoded string" * decoded)


def decode_segmentations(samples: DataFrame, model_file: str, ids: str = "ids", name: str = "decoded") -> DataFrame:
    """Add ``name``, the text that the pieces in ``ids`` spell; NULL stays NULL."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = Segmenter(model_file)
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(ids))
            yield pa.RecordBatch.from_arrays([*batch.columns, segmenter.decode(column)], names=[*batch.schema.names, name])

    return samples.mapInArrow(decode, StructType([*samples.schema.fields, StructField(name, StringType())]))


def document_segmentations(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Two different sampled segmentations of every document, and the digest of the text that each decodes to.

    ``model_file`` defaults to ``piece_bpe_32k.model`` in the folder named by TOKENIZER_DIR.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    samples = sample_segmentations(spark.read.parquet(f"{root}/documents.parquet"), model_file, decoded=True)
    return samples.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")
