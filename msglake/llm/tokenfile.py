"""Token ids of a corpus in compact binary files, and their reader.

A file holds whole documents in ascending ``doc_id`` order:

    8 bytes   magic
    8 x 5     counts, little-endian 64-bit: documents, ids, vocabulary, ids per block, payload words
    1 each    code length of every id of the vocabulary (0: unused)
    8 each    document ids
    8 each    ids per document
    8 each    bit offset of every block in the payload
    8 each    payload: canonical Huffman codes, first bit highest, in big-endian 64-bit words

Codes are canonical, so their lengths define them, and no longer than
``code_limit`` bits, so one table look-up decodes an id. Blocks have a fixed
number of ids and known bit offsets, so any of them can be decoded alone; the
reader decodes many side by side.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from msglake.config import work_dir
from msglake.llm import files
from msglake.llm.tokens import encode, id_type
from msglake.llm.words import chunks

MAGIC = b"tokhuff1"
BLOCK = 1024
_FILE_IDS = 12_000_000  # a file is closed once it has so many
_TEXT = 12_000_000  # bytes of text encoded at once
_COUNTED = 1 << 20  # ids counted at once
_STEP_BLOCKS = 2048  # blocks decoded side by side


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Optimal prefix code lengths of at most ``limit`` bits for the ids' counts (package-merge); unused ids get 0."""
    used = np.flatnonzero(counts)
    out = np.zeros(len(counts), np.uint8)
    n = len(used)
    if n <= 1:
        out[used] = 1
        return out
    if n > 1 << limit:
        raise ValueError(f"{n} ids do not fit codes of {limit} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[order].astype(np.float64)
    merged, leaf_flags = leaves, [np.ones(n, bool)]
    for _ in range(limit - 1):
        pairs = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate([leaves, pairs])
        rank = np.argsort(both, kind="stable")
        merged = both[rank]
        leaf_flags.append(rank < n)
    length, take = np.zeros(n, np.int64), 2 * n - 2
    for flags in reversed(leaf_flags):
        chosen = int(flags[:take].sum())
        length[:chosen] += 1
        take = 2 * (take - chosen)
    out[order] = length
    return out


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """The code of each id: codes ascend by length, then by id."""
    codes = np.zeros(len(lengths), np.uint64)
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    limit = int(lengths.max(initial=1))
    # Left-aligned to the limit, each code starts where the one before it ends.
    widths = np.uint64(1) << (limit - lengths[order].astype(np.int64)).astype(np.uint64)
    aligned = np.cumsum(widths) - widths
    codes[order] = aligned >> (limit - lengths[order].astype(np.int64)).astype(np.uint64)
    return codes


def _packed(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids' codes one after another in 64-bit words, and the bit offset of every block."""
    words, marks, bit = [], [], 0
    carry = np.uint64(0)
    step = BLOCK * 1024
    for k in range(0, len(ids), step):
        part = ids[k:k + step]
        width = lengths[part].astype(np.int64)
        end = np.cumsum(width) + bit % 64
        start = end - width
        marks.append(start[::BLOCK] + bit // 64 * 64)
        word, room = start >> 6, 64 - (start & 63) - width
        code = codes[part]
        here = np.where(room >= 0, code << np.maximum(room, 0).astype(np.uint64),
                        code >> np.maximum(-room, 0).astype(np.uint64))
        first = np.flatnonzero(np.diff(word, prepend=-1))  # codes are at most 64 bits: every word has a first one
        sums = np.bitwise_or.reduceat(here, first)
        out = np.zeros((int(end[-1]) >> 6) + 1, np.uint64)
        out[word[first]] = sums
        over = np.flatnonzero(room < 0)
        out[word[over] + 1] |= code[over] << (64 + room[over]).astype(np.uint64)
        out[0] |= carry
        carry = out[-1]
        words.append(out[:-1])
        bit = bit // 64 * 64 + int(end[-1])
    words.append(np.array([carry], np.uint64))
    return np.concatenate(words), np.concatenate(marks) if marks else np.zeros(0, np.int64)


def write_file(folder: str, doc_ids: list[np.ndarray], counts: list[np.ndarray], ids: list[np.ndarray],
               codes: np.ndarray, lengths: np.ndarray) -> str:
    payload, marks = _packed(np.concatenate(ids), codes, lengths)
    docs, sizes = np.concatenate(doc_ids), np.concatenate(counts)
    path, out = files.create(folder, ".tok")
    with out:
        out.write(MAGIC)
        out.write(np.array([len(docs), int(sizes.sum()), len(lengths), BLOCK, len(payload)], "<i8").tobytes())
        out.write(lengths.tobytes())
        for a, kind in ((docs, "<i8"), (sizes, "<i8"), (marks, "<i8"), (payload, ">u8")):
            out.write(a.astype(kind).tobytes())
    return path


def read_file(path: str) -> Iterator[tuple[int, np.ndarray]]:
    """(document id, ids) of every document, in file order."""
    with files.open_stream(path) as stream:
        if stream.read(8) != MAGIC:
            raise ValueError(f"not a token file: {path}")
        n_docs, n_ids, vocabulary, block, n_words = np.frombuffer(stream.read(40), "<i8").tolist()
        lengths = np.frombuffer(stream.read(vocabulary), np.uint8)
        docs = np.frombuffer(stream.read(8 * n_docs), "<i8").tolist()
        sizes = np.frombuffer(stream.read(8 * n_docs), "<i8").tolist()
        marks = np.frombuffer(stream.read(8 * -(-n_ids // block)), "<i8")
        payload = np.frombuffer(stream.read(8 * n_words), ">u8").astype(np.uint64)
    table_id, table_length, limit = _table(lengths)
    ready, have, k = [], 0, 0
    for doc, size in zip(docs, sizes):
        while have < size:
            part = _decoded(payload, marks[k:k + _STEP_BLOCKS], min(n_ids - k * block, _STEP_BLOCKS * block), block,
                            table_id, table_length, limit)
            ready.append(part)
            have += len(part)
            k += _STEP_BLOCKS
        joined = ready[0] if len(ready) == 1 else np.concatenate(ready or [np.zeros(0, np.uint32)])
        yield doc, joined[:size]
        ready, have = [joined[size:]], have - size


def _table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """For every run of ``limit`` bits, the id it starts with and that code's length."""
    limit = int(lengths.max(initial=1))
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    spans = 1 << (limit - lengths[order].astype(np.int64))
    table = np.zeros(1 << limit, np.uint32)
    table[: int(spans.sum())] = np.repeat(order, spans)
    return table, lengths[table].astype(np.int64), limit


def _decoded(payload, marks, n_ids, block, table_id, table_length, limit) -> np.ndarray:
    """Ids of consecutive blocks; all blocks advance together, one id at a time."""
    out = np.zeros((block, len(marks)), np.uint32)
    at, last = marks.copy(), len(payload) - 1
    for i in range(block):
        word = np.minimum(at >> 6, last)  # only a short last block runs past the end, and is cut below
        shift = (at & 63).astype(np.uint64)
        bits = payload[word] << shift
        after = payload[np.minimum(word + 1, last)] >> np.uint64(1) >> (np.uint64(63) - shift)
        code = (bits | after) >> np.uint64(64 - limit)
        out[i] = table_id[code]
        at += table_length[code]
    return out.T.reshape(-1)[:n_ids]


def write_corpus(spark: SparkSession, docs: DataFrame, tokenizer: str, folder: str, end_id: int = 0) -> DataFrame:
    """Encodes every whole text into token files under ``folder`` and returns their list.

    The list has a row per file: path, first_doc, n_docs, n_ids and ``start``,
    the number of ids in all files before it. A null text is empty; every
    document ends with ``end_id``. Rows without a ``doc_id`` have no place in
    the order and are refused. Repeated ids keep their rows side by side.
    """
    dtype = id_type(tokenizer)

    def tokenized(batches):
        for batch in batches:
            for part in chunks(batch, size=_TEXT):
                if part.column("doc_id").null_count:
                    raise ValueError("a document has no doc_id")
                ids = encode(part.column("text"), tokenizer, end_id, remembered=400_000)
                bounds = (ids.starts * dtype.itemsize).astype(np.int64)
                laid = pa.Array.from_buffers(pa.large_binary(), part.num_rows,
                                             [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(ids.ids))])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), laid.cast(pa.binary())], ["doc_id", "ids"])

    # Sorted ranges of documents are encoded once and kept, as codes need the counts of all of them.
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(tokenized, "doc_id long, ids binary")
     .write.option("compression", "zstd").parquet(f"{folder}/ids"))
    kept = spark.read.parquet(f"{folder}/ids")

    def counted(batches):
        total = np.zeros(0, np.int64)
        for batch in batches:
            column = batch.column("ids")
            _, offsets, data = column.buffers()
            low, high = np.frombuffer(offsets, np.int32)[[column.offset, column.offset + len(column)]] // dtype.itemsize
            for k in range(low, high, _COUNTED):  # the ids of all rows lie side by side
                found = np.bincount(np.frombuffer(data, dtype, min(_COUNTED, high - k), k * dtype.itemsize), minlength=len(total))
                found[: len(total)] += total
                total = found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], ["id", "n"])

    found = (kept.select("ids").mapInArrow(counted, "id long, n long")
             .groupBy("id").agg(F.sum("n").alias("n")).toPandas())  # at most the vocabulary
    counts = np.zeros(int(found["id"].max()) + 1 if len(found) else 1, np.int64)
    counts[found["id"]] = found["n"]
    lengths = code_lengths(counts, max(16, int(len(counts)).bit_length()))
    codes = canonical_codes(lengths)

    def written(batches):
        docs, sizes, ids, held, source = [], [], [], 0, None

        def close():
            path = write_file(f"{folder}/files", docs, sizes, ids, codes, lengths)
            row = [[path], [int(docs[0][0])], [sum(map(len, docs))], [held]]
            docs.clear(), sizes.clear(), ids.clear()
            return pa.RecordBatch.from_arrays([pa.array(row[0]), *(pa.array(x, pa.int64()) for x in row[1:])],
                                              ["path", "first_doc", "n_docs", "n_ids"])

        for batch in batches:
            # A task may read stretches of several sorted files: each gets files of its own.
            place = list(zip(batch.column("file").to_pylist(), batch.column("block").to_pylist()))
            edges = [0, *(i for i in range(1, len(place)) if place[i] != place[i - 1]), len(place)]
            for a, b in zip(edges, edges[1:]):
                if a == b:
                    continue
                if held and (place[a] != source or held >= _FILE_IDS):
                    yield close()
                    held = 0
                source = place[a]
                values = [np.frombuffer(x.as_buffer(), dtype) for x in batch.column("ids").slice(a, b - a)]
                docs.append(batch.column("doc_id").slice(a, b - a).to_numpy())
                sizes.append(np.array([len(v) for v in values], np.int64))
                ids.append(np.concatenate(values))
                held += len(ids[-1])
        if held:
            yield close()

    (kept.select("doc_id", "ids", F.col("_metadata.file_path").alias("file"),
                 F.col("_metadata.file_block_start").alias("block"))
     .mapInArrow(written, "path string, first_doc long, n_docs long, n_ids long").write.parquet(f"{folder}/list"))
    before = Window.orderBy("first_doc", "path").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return spark.read.parquet(f"{folder}/list").withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_corpus(listing: DataFrame) -> DataFrame:
    """One row per document of the listed files: doc_id, start, n_tokens, and the checksum of its ids.

    ``start`` is the number of ids before the document in the whole corpus;
    ``ids_crc32`` covers its ids as little-endian unsigned 32-bit integers.
    """

    def read(batches):
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                rows = []
                for doc, ids in read_file(path):
                    rows.append((doc, start, len(ids), zlib.crc32(ids.astype("<u4", copy=False).tobytes())))
                    start += len(ids)
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                                     ["doc_id", "start", "n_tokens", "ids_crc32"])

    files_listed = max(1, listing.count())
    return (listing.select("path", "start").repartition(files_listed)
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def round_trip(spark: SparkSession, docs: DataFrame, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Writes a corpus to token files in a fresh shared folder and describes its documents as read back."""
    return read_corpus(write_corpus(spark, docs, tokenizer, work_dir(spark, "tokens"), end_id))
