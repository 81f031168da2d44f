"""Best-fit packing of documents into training sequences of several permitted lengths.

Documents longer than the longest sequence are cut into pieces; all pieces
are packed best-fit in decreasing order. A piece that fits no open sequence
opens one of the length that costs least for what it may hold. Every opening
length is tried, each sequence is finally downsized to the shortest permitted
length that holds its contents, and the cheapest packing stands.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Pieces packed together. More would gain next to nothing: each group leaves
#: about one sequence part-filled.
GROUP_PIECES = 50_000
SEQUENCE_LENGTHS = (1024, 2048, 4096, 8192, 16384)


def sequence_cost(capacity: int, attention_length: int = 65536) -> float:
    """Work for one sequence: linear in its length, plus attention, which is as much again at ``attention_length``."""
    return capacity * (1 + capacity / attention_length)


def best_fit(lengths: np.ndarray, opening: int, capacities: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack ``lengths``, given in decreasing order, into sequences of ``opening`` or, if too short, the next length.

    Returns each piece's sequence and offset in it, and each sequence's contents.
    """
    free: dict[int, list[int]] = {}
    spaces: list[int] = []
    used: list[int] = []
    capacity: list[int] = []
    sequence, offset = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
    for i, length in enumerate(lengths.tolist()):
        at = bisect_left(spaces, length)
        if at < len(spaces):
            space = spaces[at]
            chosen = free[space].pop()
            if not free[space]:
                del free[space], spaces[at]
        else:
            chosen = len(used)
            capacity.append(opening if length <= opening else capacities[bisect_left(capacities, length)])
            used.append(0)
        sequence[i], offset[i] = chosen, used[chosen]
        used[chosen] += length
        left = capacity[chosen] - used[chosen]
        if left:
            if left not in free:
                insort(spaces, left)
                free[left] = []
            free[left].append(chosen)
    return sequence, offset, np.array(used, dtype=np.int64)


def pack_lengths(lengths: np.ndarray, capacities: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence, offset and final sequence length of each piece, in the packing of least total cost."""
    capacities = sorted(capacities)
    order = np.argsort(-lengths, kind="stable")
    cost = np.array([sequence_cost(c) for c in capacities])
    best = None
    for opening in capacities:
        sequence, offset, used = best_fit(lengths[order], opening, capacities)
        fitted = np.searchsorted(capacities, used)
        total = cost[fitted].sum()
        if best is None or total < best[0]:
            best = total, sequence, offset, np.array(capacities)[fitted]
    _, sequence, offset, fitted = best
    back = np.argsort(order, kind="stable")
    return sequence[back], offset[back], fitted[sequence][back]


def pack_documents(docs: DataFrame, length: Column, capacities: tuple[int, ...] = SEQUENCE_LENGTHS,
                   key: str = "doc_id", group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Place every document, in pieces if need be, in a sequence.

    Per piece: ``key``, ``piece`` (from 0), ``piece_start`` and
    ``piece_length`` within the document, ``sequence_id``,
    ``sequence_length`` (its permitted length) and ``sequence_offset``, where
    the piece starts in it. Pieces are dealt by hash into groups that are
    packed apart, so the work spreads however much data there is. ``length``
    must be 1 or more; rows where it is NULL or less are placed nowhere and
    left out.
    """
    longest = max(capacities)
    groups = max(1, round(docs.count() / group_pieces))
    pieces = (docs.select(F.col(key).alias("key"), length.cast("long").alias("length")).where("length > 0")
              .select("key", "length", F.explode(F.expr(f"sequence(0L, (length - 1) div {longest})")).alias("piece"))
              .select("key", "piece", F.expr(f"least(length - piece * {longest}, {longest})").alias("length"),
                      F.pmod(F.xxhash64("key", "piece"), F.lit(groups)).alias("group")))

    def pack(found: pd.DataFrame) -> pd.DataFrame:
        found = found.sort_values(["length", "key", "piece"]).reset_index(drop=True)
        sequence, offset, capacity = pack_lengths(found["length"].to_numpy(), list(capacities))
        return pd.DataFrame({
            key: found["key"], "piece": found["piece"], "piece_start": found["piece"] * longest,
            "piece_length": found["length"], "sequence_id": found["group"] * (1 << 32) + sequence,
            "sequence_length": capacity, "sequence_offset": offset})

    kind = docs.schema[key].dataType.simpleString()
    return pieces.groupBy("group").applyInPandas(
        pack, f"`{key}` {kind}, piece long, piece_start long, piece_length long, "
              "sequence_id long, sequence_length long, sequence_offset long")


def byte_tokens(text: str = "text") -> Column:
    """Tokens of a text for a byte-level model: its UTF-8 bytes and one end mark; NULL is empty."""
    return F.coalesce(F.octet_length(text), F.lit(0)) + 1


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Training sequences of 1,024 to 16,384 byte tokens that hold every document once."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"), byte_tokens())
