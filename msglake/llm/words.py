"""Words of Arrow text columns, as codes into a vocabulary of distinct words.

Natural text repeats its words, so work that depends on a word alone (hashing
it, encoding it, classing it) is done once per distinct word of a batch and
spread to the occurrences with array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# White space between words: space and the controls tab to carriage return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

CHUNK_BYTES = 4_000_000  # what is made of a chunk takes many times its size


class Words(NamedTuple):
    """``codes[starts[r]:starts[r + 1]]`` are the words of row r, as positions in ``vocabulary``."""

    starts: np.ndarray
    codes: np.ndarray
    vocabulary: list[bytes]


def chunks(batch: pa.RecordBatch, text: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts a batch between rows, so that a chunk has about ``size`` bytes of text or one row."""
    lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(lengths, dtype=np.int64) // size
    edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows in one array, and where each row starts (one entry more than rows)."""
    texts = pa.concat_arrays([pc.fill_null(texts, "")])  # from offset 0 on, without a null
    n = len(texts)
    if n == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    starts = np.frombuffer(offsets, width)[texts.offset:texts.offset + n + 1].astype(np.int64)
    if data is None or starts[-1] == starts[0]:
        return np.zeros(0, np.uint8), np.zeros(n + 1, np.int64)
    return np.frombuffer(data, np.uint8)[starts[0]:starts[-1]], starts - starts[0]


def distinct_pieces(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """Cuts ``data`` at the ascending positions ``at`` (the first is 0): a code for each piece, and the distinct pieces."""
    if not len(at):
        return np.zeros(0, np.int64), []
    offsets = np.append(at, len(data)).astype(np.int64)
    pieces = pa.Array.from_buffers(pa.large_binary(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    coded = pieces.dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary.to_pylist()


def words(texts: pa.Array, lower: bool = True) -> Words:
    """The white-space separated words of each row, A to Z lower-cased if asked. Null and empty rows have none."""
    data, rows = text_bytes(texts)
    space = SPACE[data]
    first = ~space
    first[1:] &= space[:-1]
    heads = rows[:-1][rows[:-1] < rows[1:]]
    first[heads] = ~space[heads]
    cut = first.copy()
    cut[heads] = True
    at = np.flatnonzero(cut)
    codes, vocabulary = distinct_pieces(data, at)
    word = first[at]  # the others are white space at the head of a row
    return Words(np.searchsorted(at[word], rows), codes[word],
                 [v.strip().lower() if lower else v.strip() for v in vocabulary])


def hashed(vocabulary: list[bytes], seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each entry."""
    digest = xxhash.xxh3_64_intdigest
    return np.fromiter((digest(v, seed) for v in vocabulary), np.uint64, len(vocabulary))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of each row, A to Z lower-cased, and where each row's begin.

    The words are those of ``words``. They are read eight bytes at a time, and
    most are no longer than that.
    """
    data, rows = text_bytes(texts)
    data = np.frombuffer(data.tobytes().translate(_LETTERS) + bytes(8), np.uint8)
    inside = data[:-8] != 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = rows[:-1][rows[:-1] < rows[1:]]
    first[heads] = inside[heads]
    at = np.flatnonzero(first)
    length = np.diff(at, append=len(inside))  # white space behind a word is zero and adds nothing
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    out = eight[at] & _FIRST_BYTES[np.minimum(length, 8)]
    long = np.flatnonzero(length > 8)
    if len(long):
        more = (length[long] - 1) // 8
        begin = np.cumsum(more) - more
        place = np.arange(1, more.sum() + 1) - np.repeat(begin, more)
        left = np.repeat(length[long], more) - 8 * place
        piece = eight[np.repeat(at[long], more) + 8 * place] & _FIRST_BYTES[np.minimum(left, 8)]
        factors = mixed(np.arange(int(more.max()) + 1, dtype=np.uint64)) | np.uint64(1)
        out[long] += np.add.reduceat(mixed(piece) * factors[place], begin)
    return mixed(out), np.searchsorted(at, rows)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values, one to one."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


_LETTERS = bytearray(range(256)).lower()
_LETTERS[0] = 0xFF  # occurs in no UTF-8 text
for _space in np.flatnonzero(SPACE):
    _LETTERS[_space] = 0
_FIRST_BYTES = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)  # of eight, the first k


def windows(values: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` values within a row.

    A row with fewer values, but at least one, has one run: all of them. Returns
    the hashes row after row, and where each row's begin.
    """
    n = np.diff(starts)
    full = np.maximum(n - width + 1, 0)
    out_starts = np.concatenate([[0], np.cumsum(np.where((n > 0) & (n < width), 1, full))])
    out = np.zeros(out_starts[-1], np.uint64)
    factors = mixed(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    total = max(len(values) - width + 1, 0)
    run = np.zeros(total, np.uint64)
    for k in range(width if total else 0):
        run += values[k:k + total] * factors[k]
    # Window i of row r starts at value starts[r] + i.
    long_rows = full > 0
    where = np.repeat(starts[:-1][long_rows] - np.concatenate([[0], np.cumsum(full[long_rows])[:-1]]), full[long_rows])
    target = np.repeat(long_rows, np.diff(out_starts))
    out[target] = mixed(run[where + np.arange(len(where))])
    for r in np.flatnonzero((n > 0) & (n < width)):
        short = (values[starts[r]:starts[r + 1]] * factors[: n[r]]).sum(dtype=np.uint64)
        out[out_starts[r]] = mixed(np.array([short + np.uint64(n[r])]))[0]
    return out, out_starts


def distinct_by_row(values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of each row in ascending order, and where each row's begin."""
    count = np.diff(starts)
    heads = starts[:-1][count > 0]
    # One sort of row, upper bits of the value, and place in the row.
    row_bits, place_bits = len(count).bit_length(), int(count.max(initial=0)).bit_length()
    begin = np.repeat(starts[:-1], count)
    row = np.repeat(np.arange(len(count), dtype=np.uint64) << np.uint64(64 - row_bits), count)
    order = row | (values >> np.uint64(row_bits + place_bits) << np.uint64(place_bits)) | (np.arange(len(values)) - begin).view(np.uint64)
    order.sort()
    found = values[begin + (order & np.uint64((1 << place_bits) - 1)).view(np.int64)]
    down = found[1:] < found[:-1]
    down[heads[1:] - 1] = False
    if down.any():  # values of a row differ in their lower bits only
        found = values[np.lexsort((values, row))]
    new = np.ones(len(found), bool)
    new[1:] = found[1:] != found[:-1]
    new[heads] = True
    return found[new], np.concatenate([[0], np.cumsum(new)])[starts]


class Coded(NamedTuple):
    """Words ``rows[r]`` to ``rows[r + 1]`` belong to row r; equal words have equal codes and ``vocabulary`` names them."""

    rows: np.ndarray
    begin: np.ndarray  # of each word, in the bytes of all rows
    codes: np.ndarray
    vocabulary: pa.Array


def coded_words(data: np.ndarray, rows: np.ndarray, gap: np.ndarray) -> Coded:
    """The longest stretches of bytes outside ``gap`` (a flag per byte value) of each row, exactly as they stand."""
    inside = ~gap[data]
    heads = rows[:-1][rows[:-1] < rows[1:]]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[heads] = inside[heads]
    begin = np.flatnonzero(opens)
    if not len(begin):
        return Coded(np.zeros(len(rows), np.int64), begin, begin, pa.array([], pa.large_binary()))
    lengths = np.add.reduceat(inside, begin, dtype=np.int64)
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    found = pa.Array.from_buffers(pa.large_binary(), len(begin), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])
    found = found.dictionary_encode()
    return Coded(np.searchsorted(begin, rows), begin, found.indices.to_numpy().astype(np.int64), found.dictionary)
