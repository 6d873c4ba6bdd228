"""Finds stretches of text that repeat themselves at least four times in a row.

A run is a stretch of consecutive words with a smallest period q (words q apart
are equal) that spans at least four periods and six words and that no
neighbouring word extends. Spam, broken crawls and looping generators leave them.

A run with period q holds an aligned block of 2**k words, k chosen by q, and the
same block again q words later. So every aligned block that occurs more than
once asks where it occurs next in a window of its own size. A suffix array,
sorted by doubling as far as repeats reach, gives each block its interval of
suffixes; a wavelet matrix over that interval finds the successor of a position
in a few array operations. Occurrences so near each other form an arithmetic
progression, whose members are the candidate periods; candidates are then
extended word by word to the whole run.

Each document is judged by itself, many of them in one set of array operations,
so the job is a single pass without a shuffle. Memory follows the longest text.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msglake.llm.words import SPACE, chunks, coded_words, mixed, text_bytes

PERIODS = 4  # a run spans at least so many periods
SHORTEST = 6  # and so many words
_CHUNK_BYTES = 4_000_000
_CELLS = 1 << 21  # compared at a time


class Runs(NamedTuple):
    """One entry per run, ordered by first word, then period. Ends are exclusive."""

    start: np.ndarray
    end: np.ndarray
    period: np.ndarray


class RangeSuccessor:
    """Wavelet matrix over distinct values: counts and ranks the values of any slice of the sequence."""

    def __init__(self, values: np.ndarray):
        self.sorted = np.sort(values)
        rest = np.searchsorted(self.sorted, values)
        self.bits = max(1, int(len(values) - 1).bit_length()) if len(values) else 1
        self.zeros, self.edge = [], []
        for bit in range(self.bits - 1, -1, -1):
            zero = (rest >> bit) & 1 == 0
            self.zeros.append(np.concatenate([[0], np.cumsum(zero, dtype=np.int32)]))
            self.edge.append(int(self.zeros[-1][-1]))
            rest = np.concatenate([rest[zero], rest[~zero]])

    def below(self, low: np.ndarray, high: np.ndarray, value: np.ndarray) -> np.ndarray:
        """How many entries of each slice low:high are smaller than ``value``."""
        value = np.searchsorted(self.sorted, value)
        everything = value >= len(self.sorted)
        whole, count = high - low, np.zeros(len(low), np.int64)
        for level, bit in enumerate(range(self.bits - 1, -1, -1)):
            zeros, edge = self.zeros[level], self.edge[level]
            a, b = zeros[low], zeros[high]
            one = (value >> bit) & 1 == 1
            count += np.where(one, b - a, 0)
            low, high = np.where(one, edge + low - a, a), np.where(one, edge + high - b, b)
        return np.where(everything, whole, count)

    def ranked(self, low: np.ndarray, high: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The entry of each slice that exactly ``rank`` others of the slice are smaller than."""
        found, rank = np.zeros(len(low), np.int64), rank.copy()
        for level, bit in enumerate(range(self.bits - 1, -1, -1)):
            zeros, edge = self.zeros[level], self.edge[level]
            a, b = zeros[low], zeros[high]
            one = rank >= b - a
            rank -= np.where(one, b - a, 0)
            found |= one.astype(np.int64) << bit
            low, high = np.where(one, edge + low - a, a), np.where(one, edge + high - b, b)
        return self.sorted[found]


def _slices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the slices that begin at ``starts``, one slice after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def _repeated_blocks(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array of repeated word pairs, and each aligned block that repeats: (position, length, its interval's ends).

    Suffixes are sorted by their first two words, then four, eight and so on,
    while a beginning of that length occurs twice.
    """
    none = np.zeros((0, 4), np.int64)
    # A word of a run occurs at least four times in its document, and a pair three times; hashes only let more through.
    size = 1 << max(10, int(len(x)).bit_length() + 1)
    slot = (mixed(x.astype(np.uint64)) & np.uint64(size - 1)).astype(np.int64)
    often = np.bincount(slot, minlength=size)[slot] >= PERIODS
    at = np.flatnonzero(often[:-1] & often[1:])
    if not len(at):
        return at, none
    with np.errstate(over="ignore"):
        pair = mixed(mixed(x[at].astype(np.uint64)) + x[at + 1].astype(np.uint64))
    slot = (pair & np.uint64(size - 1)).astype(np.int64)
    at = at[np.bincount(slot, minlength=size)[slot] >= PERIODS - 1]
    if not len(at):
        return at, none
    _, both = np.unique(np.concatenate([x[at], x[at + 1]]), return_inverse=True)
    key = both[:len(at)] * (int(both.max()) + 1) + both[len(at):]
    order = np.argsort(key, kind="stable")
    suffixes, key = at[order], key[order]
    slots = np.arange(len(suffixes))
    rank = np.full(len(x), -1, np.int64)
    length, blocks = 2, []
    real = np.ones(len(suffixes), bool)
    while len(slots):
        new = np.ones(len(slots), bool)
        new[1:] = key[1:] != key[:-1]
        first = np.flatnonzero(new)
        count = np.diff(np.append(first, len(slots)))
        low, many = np.repeat(slots[first], count), np.repeat(count, count)
        here = suffixes[slots]
        repeats = (many > 1) & real
        rank[here] = np.where(repeats, low, -1)
        slots, here, low, many = slots[repeats], here[repeats], low[repeats], many[repeats]
        aligned = here % length == 0
        blocks.append(np.stack([here, np.full(len(here), length), low, low + many], axis=1)[aligned])
        further = here + length
        second = np.where(further < len(x), rank[np.minimum(further, len(x) - 1)], -1)
        key = low * (len(suffixes) + 1) + second + 1
        order = np.argsort(key, kind="stable")
        suffixes[slots] = here[order]
        key, real = key[order], second[order] >= 0
        length *= 2
    return suffixes, np.concatenate(blocks)


def _matching(x: np.ndarray, at: np.ndarray, shift: np.ndarray, step: int, most: np.ndarray) -> np.ndarray:
    """How many words from ``at`` on, forwards or backwards by ``step``, equal those ``shift`` later; at most ``most``."""
    done = np.zeros(len(at), np.int64)
    left, width = np.arange(len(at)), 8
    while len(left):
        going = []
        lot = max(1, _CELLS // width)
        for a in range(0, len(left), lot):
            own = left[a:a + lot]
            i = (at[own] + step * done[own])[:, None] + step * np.arange(width)
            j = i + shift[own][:, None]
            fits = (i >= 0) & (j < len(x)) & (np.arange(width) < (most - done)[own][:, None])
            equal = fits & (x[np.clip(i, 0, len(x) - 1)] == x[np.clip(j, 0, len(x) - 1)])
            stop = np.where(equal.all(axis=1), width, equal.argmin(axis=1))
            done[own] += stop
            going.append(own[stop == width])
        left, width = np.concatenate(going), min(2 * width, _CELLS)
    return done


def periodic_runs(x: np.ndarray) -> Runs:
    """All runs of a sequence of non-negative integers."""
    empty = np.zeros(0, np.int64)
    if len(x) < SHORTEST:
        return Runs(empty, empty, empty)
    suffixes, blocks = _repeated_blocks(x)
    if not len(blocks):
        return Runs(empty, empty, empty)
    tree = RangeSuccessor(suffixes)
    s, b, low, high = blocks.T
    # The periods whose runs always hold an aligned block of b words and its copy.
    nearest, farthest = -(-(2 * b - 1) // 3), -(-(4 * b - 1) // 3) - 1
    before, until = tree.below(low, high, s + nearest), tree.below(low, high, s + farthest + 1)
    near = until > before
    s, b, low, high, before, count = (v[near] for v in (s, b, low, high, before, until - before))
    first = tree.ranked(low, high, before) - s
    several = count > 1
    second = first.copy()
    second[several] = tree.ranked(low[several], high[several], before[several] + 1) - s[several]
    found = [(s, b, first), (s[count == 2], b[count == 2], second[count == 2])]
    # Three occurrences: the block has period p itself. Where the stretch of period p around it breaks off,
    # the stretch around its copy must do so too, one period of the run later.
    s, b, first, count, p = (v[count > 2] for v in (s, b, first, count, second - first))
    right = s + p + _matching(x, s, p, 1, 3 * b)
    apart = right < s + first + b
    s, b, first, count, p, right = (v[apart] for v in (s, b, first, count, p, right))
    copy_right = s + first + p + _matching(x, s + first, p, 1, 4 * b)
    copy_left = s + first - _matching(x, s + first - 1, p, -1, 3 * b)
    left = s - _matching(x, s - 1, p, -1, 3 * b)
    for q in (copy_right - right, copy_left - left):
        fits = (q >= first) & (q <= first + p * (count - 1)) & ((q - first) % p == 0)
        found.append((s[fits], b[fits], q[fits]))
    s, b, q = np.unique(np.stack([np.concatenate(v) for v in zip(*found)]), axis=1)
    same = _matching(x, s, q, 1, b) == b  # true of all but for blocks at the edge of what was sorted
    order = np.lexsort((s[same], q[same]))
    s, b, q = s[same][order], b[same][order], q[same][order]
    # Neighbouring blocks with one period lie in one run.
    head = np.ones(len(s), bool)
    head[1:] = (q[1:] != q[:-1]) | (s[1:] != s[:-1] + b[:-1])
    tail = np.append(head[1:], True)[:len(s)]
    start, b, q, end = s[head], b[head], q[head], (s + b)[tail]
    most = np.full(len(start), len(x))
    start = start - _matching(x, start - 1, q, -1, most)
    end = end + _matching(x, end, q, 1, most) + q
    long = end - start >= np.maximum(SHORTEST, PERIODS * q)
    # A stretch that also has a smaller period was found with that one too.
    start, end, q = np.unique(np.stack([start[long], end[long], q[long]]), axis=1)
    smallest = np.ones(len(start), bool)
    smallest[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, q = start[smallest], end[smallest], q[smallest]
    order = np.lexsort((q, start))
    return Runs(start[order], end[order], q[order])


_SCHEMA = ("doc_id long, n_runs long, start long, length long, period long, exponent_milli long, "
           "runs_sha256 string, collapsed_sha256 string, collapsed string")


def _judged(part: pa.RecordBatch, with_text: bool) -> pa.RecordBatch:
    found = coded_words(*text_bytes(part.column("text")), SPACE)
    rows, n = found.rows, part.num_rows
    size = np.diff(rows)
    # Words of different documents never equal each other.
    runs = periodic_runs(np.repeat(np.arange(n), size) * max(1, len(found.vocabulary)) + found.codes)
    row = np.searchsorted(rows, runs.start, side="right") - 1
    change = np.zeros(len(found.codes) + 1, np.int64)
    np.add.at(change, runs.start + runs.period, 1)
    np.add.at(change, runs.end, -1)
    kept = np.cumsum(change[:-1]) == 0
    places = np.concatenate([[0], np.cumsum(kept)])[rows]
    lists = pa.LargeListArray.from_arrays(pa.array(places), found.vocabulary.take(pa.array(found.codes[kept])))
    collapsed = pc.binary_join(lists, pa.scalar(b" ", pa.large_binary()))
    edges = np.searchsorted(row, np.arange(n + 1))
    start, length = runs.start - rows[row], runs.end - runs.start
    best = [None] * n
    listed = [b""] * n
    for r in np.flatnonzero(np.diff(edges)).tolist():
        own = list(zip(*(v[edges[r]:edges[r + 1]].tolist() for v in (start, length, runs.period))))
        listed[r] = "".join(f"{a},{k},{q}\n" for a, k, q in own).encode()
        best[r] = min(own, key=lambda run: (-run[1], run[0], run[2]))
    nothing = (None, None, None)
    columns = [part.column("doc_id"), pa.array(np.diff(edges)),
               *(pa.array([(b or nothing)[k] for b in best], pa.int64()) for k in range(3)),
               pa.array([b and 1000 * b[1] // b[2] for b in best], pa.int64()),
               pa.array([hashlib.sha256(v).hexdigest() for v in listed]),
               pa.array([hashlib.sha256(v.as_buffer()).hexdigest() for v in collapsed]),
               collapsed.cast(pa.large_string()).cast(pa.string()) if with_text else pa.nulls(n, pa.string())]
    return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in _SCHEMA.split(", ")])


def find_runs(docs: DataFrame, with_text: bool = True) -> DataFrame:
    """The periodic runs of every whole text of ``docs`` (doc_id, text).

    Words are what stands between spaces and the controls tab to carriage
    return, upper and lower case told apart. Returns per row of ``docs``:
    ``n_runs``; ``start`` (word number from 0), ``length``, ``period`` and
    ``exponent_milli`` (1000 * length / period) of the longest run, of equally
    long ones the first, null without a run; ``collapsed``, the text's words
    without what repeats the first period of a run, joined by spaces (left null
    unless ``with_text``); and SHA-256 digests of it and of the list of all
    runs. A null or empty text has no runs and collapses to nothing. Repeated
    ids are judged row by row, and other columns are left out.
    """
    def judge(batches):
        for batch in batches:
            for part in chunks(batch, size=_CHUNK_BYTES):
                yield _judged(part, with_text)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(judge, _SCHEMA)
