"""What the set-similarity joins share: a rare-first order of tokens, and candidates that share a rare token.

Two sets with a Jaccard similarity of at least ``num / den`` share a token
among the rarest few of each (their prefixes). The order of tokens may be any
that all sets agree on; rare-first keeps the groups of sets that share a prefix
token small. Tokens are 64-bit hashes; equality of two sets is that of their hashes.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msglake.llm.words import chunks, distinct_by_row

_BUCKETS = 1 << 24
_BLOCK = 1 << 16
MARKS = 1 << 26
_SHIFT = np.uint64(40)  # leaves a hash's bucket

# Tokens of a chunk of rows, and where those of each item begin.
Tokens = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]


def token_rarity(docs: DataFrame, tokens: Tokens) -> np.ndarray:
    """How common the tokens of each of 2^24 hash buckets are in all of ``docs``, one byte each; a fixed size for any corpus.

    A task counts in an array of its own and hands on the buckets in use, so what
    is shuffled doesn't depend on how many tokens there are.
    """

    def count(batches):
        total = np.zeros(_BUCKETS, np.int32)
        for batch in batches:
            for part in chunks(batch):
                np.add.at(total, (tokens(part)[0] >> _SHIFT).view(np.int64), np.int32(1))  # ten times as fast as a plain 1
        used = np.flatnonzero(total)
        edges = np.searchsorted(used, np.arange(0, _BUCKETS + 1, _BLOCK))
        places, counts = (used % _BLOCK).astype(np.uint16), total[used]
        blocks = np.flatnonzero(np.diff(edges))
        yield pa.RecordBatch.from_arrays(
            [pa.array(blocks, pa.int32()), *(pa.array([c[edges[k]:edges[k + 1]].tobytes() for k in blocks], pa.binary()) for c in (places, counts))],
            ["block", "places", "counts"])

    def add(batches):
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, places, counts in zip(batch.column("block").to_pylist(), batch.column("places"), batch.column("counts")):
                own = totals.setdefault(block, np.zeros(_BLOCK, np.int64))
                own[np.frombuffer(places.as_buffer(), np.uint16)] += np.frombuffer(counts.as_buffer(), np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array([_rarity(t).tobytes() for t in totals.values()], pa.binary())],
                                         ["block", "rarity"])

    found = (docs.mapInArrow(count, "block int, places binary, counts binary").repartition("block")
             .mapInArrow(add, "block int, rarity binary").toArrow())
    rarity = np.zeros(_BUCKETS, np.uint8)
    for block, part in zip(found.column("block").to_pylist(), found.column("rarity").to_pylist()):
        rarity[block * _BLOCK:(block + 1) * _BLOCK] = np.frombuffer(part, np.uint8)
    return rarity


def _rarity(counts: np.ndarray) -> np.ndarray:
    """The highest byte of a token's sort key: grows with the logarithm of its bucket's count."""
    return np.minimum(np.log2(counts + 1.0) * 5, 255).astype(np.uint8)


def occurs_again(keys: np.ndarray) -> np.ndarray:
    """Whether the tokens of these sort keys may occur more than once in the corpus; others join nothing."""
    return keys >> np.uint64(56) > _rarity(np.ones(1))[0]


def ranked(tokens: np.ndarray, starts: np.ndarray, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct tokens of every item as sort keys, rare ones first, and where each item's begin."""
    return distinct_by_row((rarity[(tokens >> _SHIFT).view(np.int64)].astype(np.uint64) << np.uint64(56)) | (tokens >> np.uint64(8)), starts)


def id_slot(doc_id: str = "doc_id") -> F.Column:
    """The place of a document in the table of ``marked_ids``."""
    return F.pmod(F.xxhash64(doc_id), F.lit(MARKS))


def marked_ids(ids: DataFrame, slot: F.Column | None = None) -> np.ndarray:
    """A bit for each of 2^26 hash slots (of ``doc_id`` unless told) that ``ids`` has, packed; 8 MB for any corpus.

    With it a scan leaves out most documents that nobody asks for, so that their
    texts need not be shuffled to find that out. Some of the others pass too.
    """
    slot = (id_slot() if slot is None else slot) + 1
    found = (ids.select(F.bitmap_bucket_number(slot).alias("block"), F.bitmap_bit_position(slot).alias("bit"))
             .groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits")).toArrow())
    marks = np.zeros(MARKS // 8, np.uint8)
    for block, bits in zip(found.column("block").to_pylist(), found.column("bits").to_pylist()):
        marks[(block - 1) * len(bits):block * len(bits)] = np.frombuffer(bits, np.uint8)
    return marks


def prefixes(size: np.ndarray, num: int, den: int) -> tuple[np.ndarray, np.ndarray]:
    """(item, position) of every prefix token, for items with sets of the given sizes."""
    length = np.where(size > 0, size - (num * size + den - 1) // den + 1, 0)
    item = np.repeat(np.arange(len(size)), length)
    return item, np.arange(len(item)) - np.repeat(np.cumsum(length) - length, length)


def possible(size: str, position: str, other_size: str, other_position: str, num: int, den: int) -> str:
    """SQL for the length and positional filters.

    If a shared token is the first one that two sets share, the rest of the
    shorter remainder bounds their overlap. A pair that is similar passes at
    that token, whatever it gives at others.
    """
    return (f"least({size}, {other_size}) * {den} >= greatest({size}, {other_size}) * {num} and "
            f"least({size} - {position}, {other_size} - {other_position}) * {num + den} "
            f">= {num} * ({size} + {other_size})")


def grouped(rows: DataFrame, item: list[str], more: list[str]) -> DataFrame:
    """Of prefix rows (token, item columns, more columns), those whose token an earlier item has too.

    Adds that token's first item, by the item columns, as ``first_`` columns.
    Rows pass in sorted order, so a token's group may have any size; a token
    that one item alone has ends here.
    """
    names = ["token", *item, *more]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in (rows.schema[n] for n in names))
    schema += "".join(f", first_{f.name} {f.dataType.simpleString()}" for f in (rows.schema[n] for n in names[1:]))
    out_names = names + [f"first_{n}" for n in names[1:]]

    def pair(batches):
        head = None  # the first row of the token that the last batch ended with
        for batch in batches:
            if not batch.num_rows:
                continue
            batch = batch.select(names)
            offset = 0
            if head is not None:
                batch = pa.Table.from_batches([head, batch]).combine_chunks().to_batches()[0]
                offset = 1
            token = batch.column("token").to_numpy()
            new = np.ones(len(token), bool)
            new[1:] = token[1:] != token[:-1]
            first = np.maximum.accumulate(np.where(new, np.arange(len(token)), 0))
            later = np.flatnonzero(~new)
            later = later[later >= offset]
            head = batch.slice(int(first[-1]), 1)
            if len(later):
                own, other = batch.take(pa.array(later)), batch.take(pa.array(first[later]))
                yield pa.RecordBatch.from_arrays([*own.columns, *other.columns[1:]], out_names)

    return rows.select(names).repartition("token").sortWithinPartitions("token", *item).mapInArrow(pair, schema)


def overlap_reaches(a: np.ndarray, b: np.ndarray, num: int, den: int) -> bool:
    """Whether two ascending sets have a Jaccard similarity of at least num / den.

    First the suffix filter: both sets are cut at the same values, and the
    sizes of the parts bound how far the sets can agree.
    """
    total = len(a) + len(b)
    need = -(-num * total // (num + den))
    if min(len(a), len(b)) < need:
        return False
    if total > 64:
        at = a[len(a) // 8::max(1, len(a) // 8)]
        apart = np.abs(np.diff(np.searchsorted(a, at), prepend=0, append=len(a))
                       - np.diff(np.searchsorted(b, at), prepend=0, append=len(b))).sum()
        if (total - apart) // 2 < need:
            return False
    both = np.concatenate([a, b])
    both.sort()
    return int((both[1:] == both[:-1]).sum()) >= need
