"""Packs documents into as few training sequences of a fixed length as possible.

Only the histogram of piece lengths matters for how full sequences get, and it
has at most ``capacity`` entries whatever the corpus. The driver therefore
solves a linear program over configurations (which lengths share a sequence)
and Spark deals the pieces out by the solution.
"""

from __future__ import annotations

import logging
import math
import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from msglake.config import work_dir
from msglake.llm.tokens import encode
from msglake.llm.words import chunks

CAPACITY = 2048
_log = logging.getLogger(__name__)
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """One row per piece of a document's token ids, ``end_id`` included.

    Documents of up to ``capacity`` ids are one piece. Longer ones are cut into
    full pieces; what is left over is the first piece. A null text is empty, so
    its piece is the end id alone. ``ids_crc32`` is the checksum of the ids as
    little-endian 32-bit integers.
    """

    def cut(batches):
        for batch in batches:
            for part in chunks(batch):
                ids = encode(part.column("text"), tokenizer, end_id)
                data = ids.ids.astype("<u4")
                n = np.diff(ids.starts)
                count = -(-n // capacity)
                row = np.repeat(np.arange(len(n)), count)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                first = n - (count - 1) * capacity
                start = np.where(piece == 0, 0, first[row] + (piece - 1) * capacity)
                length = np.where(piece == 0, first[row], capacity)
                at = ids.starts[:-1][row] + start
                crc = [zlib.crc32(data[a:a + k]) for a, k in zip(at.tolist(), length.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, _PIECES)


def _best_pattern(prices: np.ndarray, lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, float]:
    """How often each length appears in the most valuable sequence (unbounded knapsack), and its value."""
    value = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, -1)
    for room in range(int(lengths[0]), capacity + 1):
        usable = np.searchsorted(lengths, room, "right")
        worth = value[room - lengths[:usable]] + prices[:usable]
        k = int(np.argmax(worth))
        value[room], choice[room] = worth[k], k
    pattern = np.zeros(len(lengths), np.int64)
    room = capacity
    while room >= lengths[0]:
        k = choice[room]
        pattern[k] += 1
        room -= int(lengths[k])
    return pattern, float(value[capacity])


def _filled(left: np.ndarray, lengths: np.ndarray, capacity: int) -> np.ndarray:
    """One sequence from what is left: the longest piece, then always the longest that fits."""
    pattern, room = np.zeros(len(lengths), np.int64), capacity
    k = len(lengths)
    while k:
        k = min(k, int(np.searchsorted(lengths, room, "right")))
        have = np.flatnonzero(left[:k])
        if not len(have):
            break
        k = int(have[-1])
        pattern[k] = min(left[k], room // lengths[k])
        room -= int(pattern[k] * lengths[k])
    return pattern


class Plan(NamedTuple):
    """``sequences`` (pattern, how many follow it), the least number any packing needs, and the share of pieces the program placed."""

    sequences: list[tuple[np.ndarray, int]]
    bound: int
    placed: float

    @property
    def total(self) -> int:
        return sum(times for _, times in self.sequences)


def _whole(used: dict[bytes, float], lengths: np.ndarray, counts: np.ndarray, capacity: int, bound: int) -> Plan:
    """Whole sequences by the program's patterns; what those leave is filled longest first."""
    covered = sum(x * np.frombuffer(p, np.int64) for p, x in used.items())
    scale = 1 / max(1.0, float(np.max(covered / counts)))
    left, plan = counts.copy(), []
    for p, x in sorted(used.items(), key=lambda item: -item[1]):
        pattern = np.frombuffer(p, np.int64)
        on = pattern > 0
        times = min(int(x * scale), int(np.min(left[on] // pattern[on])))
        if times:
            plan.append((pattern, times))
            left = left - times * pattern
    placed = 1 - float(left.sum() / counts.sum())
    while left.any():
        pattern = _filled(left, lengths, capacity)
        on = pattern > 0
        times = int(np.min(left[on] // pattern[on]))
        plan.append((pattern, times))
        left = left - times * pattern
    return Plan(plan, bound, placed)


def configurations(lengths: np.ndarray, counts: np.ndarray, capacity: int, rounds: int = 120, rate: float = 0.5) -> Plan:
    """Which lengths share a sequence, for ascending ``lengths`` with their ``counts``.

    The covering program (fewest sequences that hold every piece) is solved by
    multiplicative weights: each round prices the lengths, takes the pattern of
    most value, and lowers the prices of what it covers. Prices under which no
    sequence is worth more than one bound the number of sequences from below.
    After every ``rounds`` rounds the averaged solution is made whole; the
    program ends when the gap to the bound is closed or has shrunk by less than
    a hundredth. All parts run over the histogram, so their cost does not
    depend on the number of pieces.
    """
    if not len(lengths):
        return Plan([], 0, 1.0)
    weights = lengths / capacity
    used: dict[bytes, float] = {}
    best, bound = None, float(counts[2 * lengths > capacity].sum())  # no two of these share a sequence
    while True:
        for _ in range(rounds):
            pattern, value = _best_pattern(weights, lengths, capacity)
            bound = max(bound, float(weights @ counts) / value)
            on = pattern > 0
            amount = float(np.min(counts[on] / pattern[on]))
            used[pattern.tobytes()] = used.get(pattern.tobytes(), 0.0) + amount
            weights = weights * np.exp(-rate * amount * pattern / counts)
            weights = weights / weights.max()
        least = math.ceil(bound - 1e-6)
        plan = _whole(used, lengths, counts, capacity, least)
        gap = np.inf if best is None else best.total - best.bound
        if best is None or plan.total <= best.total:
            best = plan
        best = best._replace(bound=least)
        if best.total <= least or best.total - least > 0.99 * gap:
            return best


def _slots(plan: list[tuple[np.ndarray, int]], lengths: np.ndarray) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset): where the pieces of each length go, by rank."""
    rank, sequence, rows = np.zeros(len(lengths), np.int64), 0, []
    for pattern, times in plan:
        offset = 0
        for k in np.flatnonzero(pattern)[::-1]:
            for _ in range(int(pattern[k])):
                rows.append((int(lengths[k]), int(rank[k]), sequence, offset))
                rank[k] += times
                offset += int(lengths[k])
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack(spark: SparkSession, pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with a ``length`` of at most ``capacity``.

    Sequences are filled without gaps from offset 0. ``pieces`` must also have
    ``doc_id`` and ``piece``, which order the pieces of one length; repeated
    rows each get their own place. An empty table gives an empty result.
    """
    folder = work_dir(spark, "packing")
    pieces.write.parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")
    columns = pieces.columns
    # Ranks within a length come from ranks within (length, salt) plus the counts
    # of lower salts, as one length may hold most pieces.
    salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(salts)).cast("int"))
    groups = salted.groupBy("length", "_salt").agg(F.count("*").alias("_n"))
    by_salt = Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    bases = groups.withColumn("_base", F.coalesce(F.sum("_n").over(by_salt), F.lit(0)))
    histogram = groups.groupBy("length").agg(F.sum("_n").alias("n")).toPandas().sort_values("length")
    lengths, counts = histogram["length"].to_numpy(np.int64), histogram["n"].to_numpy(np.int64)
    plan = configurations(lengths, counts, capacity)
    _log.info("%d sequences, at least %d needed, %.1f %% of the pieces placed by the program", plan.total, plan.bound, 100 * plan.placed)
    slots = _slots(plan.sequences, lengths)
    keys = (slots[:, 0] << 44) + slots[:, 1]

    ranked = (salted.withColumn("_rank", F.row_number().over(
        Window.partitionBy("length", "_salt").orderBy("doc_id", "piece")) - 1)
        .join(bases.select("length", "_salt", "_base"), ["length", "_salt"])
        .select(*columns, (F.col("_rank") + F.col("_base")).alias("_rank")))

    def place(batches):
        for batch in batches:
            rank = batch.column("_rank").to_numpy()
            slot = np.searchsorted(keys, (batch.column("length").to_numpy() << 44) + rank, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(slots[slot, 2] + rank - slots[slot, 1]),
                 pa.array(slots[slot, 3])], [*columns, "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer: str, capacity: int = CAPACITY,
                   end_id: int = 0) -> DataFrame:
    """Token pieces of whole documents with their places in training sequences (see ``token_pieces`` and ``pack``)."""
    return pack(spark, token_pieces(docs, tokenizer, capacity, end_id), capacity)
