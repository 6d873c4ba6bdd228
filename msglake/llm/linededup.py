"""Removes lines that repeat an earlier line of the corpus, exactly or nearly.

An exact set-similarity join over the lines' words: rare-first prefixes find
candidates, lengths and positions prune them, and whole word sets decide.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msglake.config import work_dir
from msglake.llm.files import saver
from msglake.llm.prefixjoin import MARKS, id_slot, marked_ids, occurs_again, possible, prefixes, ranked, token_rarity
from msglake.llm.words import chunks, distinct_by_row, mixed, word_hashes

_LINE = ["doc_id", "line"]
_PAIR = ["a_doc_id", "a_line", "b_doc_id", "b_line"]
_ROW = ["token", "size", "whole", "bits", "other_bits", "doc_id", "line", "pos"]
_COPY, _CANDIDATE, _MORE = range(3)
_TRIES = 4
_SIZES = (1 << 31) - 1  # the bits of a size
_LINE_STEP = 40503
_BAND_STEP = 7368787
_PAIRS = 1 << 18  # pairs of lines that are compared at once
_CHUNK = 4_000_000  # bytes of text that are cut into lines at once


def _lines(part: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All lines of a chunk, the row that each is from, and its number there from 0."""
    lines = pc.split_pattern(pc.fill_null(part.column("text"), ""), "\n")
    count = pc.list_value_length(lines).to_numpy()
    row = np.repeat(np.arange(len(count)), count)
    return lines.flatten(), row, np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)


def _tokens(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return word_hashes(_lines(part)[0])


def _marked(marks: np.ndarray, slot: np.ndarray) -> np.ndarray:
    """The places in ``slot`` whose bit is set in a table of ``marked_ids``."""
    return np.flatnonzero((marks[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1)


def _marked_lines(part: pa.RecordBatch, marks: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Of the lines of a chunk, those with a mark."""
    lines, row, number = _lines(part)
    chosen = _marked(marks, (part.column("slot").to_numpy()[row] + number * _LINE_STEP) % MARKS)
    return lines.take(pa.array(chosen)), row[chosen], number[chosen]


def _prefix_rows(docs: DataFrame, rarity: np.ndarray, num: int, den: int,
                 only_lines: np.ndarray | None = None, only_tokens: np.ndarray | None = None) -> DataFrame:
    """Prefix tokens of the lines' word sets, and one token more per line, with ``pos`` -1, for its whole set.

    Rows of equal sets have equal ``size``, ``bits`` and ``whole``. ``bits`` and
    ``other_bits`` tell for 128 hash values whether an odd number of the set's
    words have it, so that lines of up to about 200 words are told apart too.
    Of lines with equal sets in one chunk only the first gets prefix tokens.
    Tables of marks leave out most other lines or tokens, and all rows for whole sets.
    """
    # Smaller sets are similar to equal ones only.
    smallest = next(n for n in range(1, den * den) if n * den >= (n + 1) * num)

    def cut(batches):
        for batch in batches:
            for part in chunks(batch, size=_CHUNK):
                lines, row, number = _lines(part) if only_lines is None else _marked_lines(part, only_lines)
                keys, starts = ranked(*word_hashes(lines), rarity)
                size = np.diff(starts)
                own = np.flatnonzero(size)
                if not len(own):
                    continue
                heads = starts[own]
                doc_id = part.column("doc_id").to_numpy()[row]
                bits, other_bits, whole = np.zeros((3, len(size)), np.uint64)
                upper, bit = (keys >> np.uint64(6)) & np.uint64(1), keys & np.uint64(63)
                bits[own] = np.bitwise_xor.reduceat((upper ^ np.uint64(1)) << bit, heads)
                other_bits[own] = np.bitwise_xor.reduceat(upper << bit, heads)
                spread = mixed(keys)
                token = np.add.reduceat(spread, heads)
                whole[own] = np.add.reduceat(spread * spread, heads)
                order = np.lexsort((number[own], doc_id[own], token))
                first = own[order[np.append(True, np.diff(token[order]) != 0)]]
                long_enough = np.zeros(len(size), np.int64)
                long_enough[first] = np.where(size[first] < smallest, 0, size[first])
                item, position = prefixes(long_enough, num, den)
                shared = occurs_again(keys[starts[item] + position])
                item, position = item[shared], position[shared]
                if only_tokens is not None:
                    slot = (keys[starts[item] + position] % np.uint64(MARKS)).astype(np.int64) + np.frexp(size[item])[1] * _BAND_STEP
                    wanted = _marked(only_tokens, slot % MARKS)
                    item, position = item[wanted], position[wanted]
                if only_lines is not None or only_tokens is not None:
                    own, token = own[:0], token[:0]
                every = np.concatenate([item, own])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([keys[starts[item] + position], token]).view(np.int64)),
                     pa.array(size[every], pa.int32()), pa.array((whole[every] >> np.uint64(32)).astype(np.uint32).view(np.int32)),
                     pa.array(bits[every].view(np.int64)), pa.array(other_bits[every].view(np.int64)), pa.array(doc_id[every]), pa.array(number[every], pa.int32()),
                     pa.array(np.concatenate([position, np.full(len(own), -1)]), pa.int32())], _ROW)

    return docs.mapInArrow(cut, "token long, size int, whole int, bits long, other_bits long, doc_id long, line int, pos int")


def _partners(rows: DataFrame, num: int, den: int) -> DataFrame:
    """What the lines that share a token say of each other: (a_doc_id, a_line, b_doc_id, b_line, kind), a being earlier.

    Kind ``_COPY``: b has the same words as a. Kind ``_CANDIDATE``: they may be
    similar. A line has up to ``_TRIES`` candidates a token; if there are more, a
    row of kind ``_MORE`` says so. Rows pass in order of token and size, so only
    different sets of a token that are nearly as long as the present one are held.
    That order is one number, by which Spark sorts much faster than by columns. It
    has the upper bits of the token; others that share them give needless candidates.
    """

    def look(batches):
        # Columns of ``_ROW``, how many candidates a line has had, and whether it is still to be compared.
        held = [np.zeros(0, t) for t in (np.int64, np.int32, np.int32, np.int64, np.int64, np.int64, np.int32, np.int32, np.int64, bool)]
        for batch in chain(batches, [None]):
            if batch is not None:
                n = batch.num_rows
                held = [np.concatenate(c) for c in zip(held, [*(batch.column(c).to_numpy() for c in _ROW), np.zeros(n, np.int64), np.ones(n, bool)])]
            if not len(held[0]):
                continue
            place = held[0] & ~_SIZES | held[1]
            group = np.cumsum(np.append(False, place[1:] != place[:-1]))
            # Equal sets together, the earliest line first.
            alike = (group << 32) + held[2]
            order = np.argsort(alike)
            same = np.append(False, np.diff(alike[order]) == 0)
            same[:-1] |= same[1:]
            again = order[same]
            order[same] = again[np.lexsort((held[6][again], held[5][again], alike[again]))]
            token, size, whole, bits, other_bits, doc_id, line, pos, had, fresh = now = [c[order] for c in held]
            new = np.ones(len(token), bool)
            new[1:] = (token[1:] != token[:-1]) | (size[1:] != size[:-1]) | (whole[1:] != whole[:-1]) | (bits[1:] != bits[:-1])
            copy = np.flatnonzero(~new & (pos < 0))
            first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))[copy]
            other = (doc_id[first] != doc_id[copy]) | (line[first] != line[copy])  # a repeated row is no copy of itself
            out = [(first[other], copy[other], _COPY)]

            # More sets of the last token and size may follow, or earlier lines with the same.
            still = (place == place[-1]) & (batch is not None)
            own = np.flatnonzero(new & (pos >= 0) & ~still)
            low = np.searchsorted(place[own], place[own] & ~_SIZES | -(-num * size[own].astype(np.int64) // den))
            count = np.where(fresh[own], np.arange(len(own)) - low, 0)
            done = np.cumsum(count)
            edges = np.unique(np.append(np.searchsorted(done, np.arange(0, done[-1] if len(done) else 0, _PAIRS)), len(own)))
            for p, q in zip(edges[:-1].tolist(), edges[1:].tolist()):
                c = count[p:q]
                x = np.repeat(np.arange(p, q), c)
                y = own[np.arange(len(x)) - np.repeat(np.cumsum(c) - c, c) + np.repeat(low[p:q], c)]
                x = own[x]
                both = size[x].astype(np.int64) + size[y]
                apart = sum(np.bitwise_count((b[x] ^ b[y]).view(np.uint64)).astype(np.int64) for b in (bits, other_bits))
                most = np.minimum(np.minimum(size[x] - pos[x], size[y] - pos[y]), (both - np.maximum(apart, 1)) // 2)
                other = (doc_id[x] != doc_id[y]) | (line[x] != line[y])
                fits = np.flatnonzero(other & (most * (num + den) >= num * both))
                x, y, apart = x[fits], y[fits], apart[fits]
                swap = (doc_id[x] < doc_id[y]) | ((doc_id[x] == doc_id[y]) & (line[x] < line[y]))
                a, b = np.where(swap, x, y), np.where(swap, y, x)
                order = np.lexsort((apart, b))  # the nearest first
                a, b = a[order], b[order]
                turn = np.arange(len(b)) - np.searchsorted(b, b) + had[b]
                out += [(a[turn < _TRIES], b[turn < _TRIES], _CANDIDATE), (a[turn == _TRIES], b[turn == _TRIES], _MORE)]
                np.add.at(had, b, 1)
            for a, b, kind in out:
                if len(a):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc_id[a]), pa.array(line[a]), pa.array(doc_id[b]), pa.array(line[b]),
                         pa.array(np.full(len(a), kind, np.int32))], [*_PAIR, "kind"])
            keep = new & (still | (pos >= 0)) & (place >= (place[-1] & ~_SIZES | -(-num * int(size[-1]) // den)))
            held = [c[keep] for c in (*now[:-1], still)]

    return (rows.repartition("token").sortWithinPartitions(F.expr(f"token & {~_SIZES} | size"))
            .mapInArrow(look, "a_doc_id long, a_line int, b_doc_id long, b_line int, kind int"))


def _candidate(x: str, y: str, num: int, den: int) -> str:
    """SQL for what two prefix rows of different sets must meet: lengths, positions, and few words that only one has."""
    return (possible(f"{x}.size", f"{x}.pos", f"{y}.size", f"{y}.pos", num, den)
            + f" and ({x}.size + {y}.size - greatest(1, bit_count({x}.bits ^ {y}.bits) + bit_count({x}.other_bits ^ {y}.other_bits))) * {num + den} >= 2 * {num} * ({x}.size + {y}.size)")


def _line_slot() -> F.Column:
    """The place of a line in the table of ``marked_ids``."""
    return F.pmod(id_slot() + F.col("line").cast("long") * _LINE_STEP, F.lit(MARKS))


def _verified(docs: DataFrame, pairs: DataFrame, num: int, den: int, saved: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Those of the pairs of lines (a_ and b_ columns) whose word sets are similar; ``saved`` stores these lines' sets."""
    lines_of = [pairs.select(*(F.col(f"{s}_{c}").alias(c) for c in _LINE)) for s in "ab"]
    wanted = marked_ids(lines_of[0].union(lines_of[1]), _line_slot())

    def sets(batches):
        for batch in batches:
            for part in chunks(batch, size=_CHUNK):
                lines, row, number = _marked_lines(part, wanted)
                values, starts = distinct_by_row(*word_hashes(lines))
                laid = pa.Array.from_buffers(pa.large_binary(), len(lines),
                                             [None, pa.py_buffer(starts * 8), pa.py_buffer(values)])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(row)), pa.array(number, pa.int32()),
                     laid.cast(pa.binary())], [*_LINE, "words"])

    def compare(batches):
        for batch in batches:
            for part in chunks(batch, "a_words", _CHUNK):
                both = pc.binary_join_element_wise(*(part.column(c).cast(pa.large_binary()) for c in ("a_words", "b_words")), pa.scalar(b"", pa.large_binary()))
                _, offsets, data = both.buffers()
                starts = np.frombuffer(offsets, np.int64)[:len(both) + 1] // 8
                total, union = np.diff(starts), np.diff(distinct_by_row(np.frombuffer(data, np.uint64, starts[-1]), starts)[1])
                yield part.select(_PAIR).filter(pa.array((total - union) * (num + den) >= num * total))

    found = saved(docs.mapInArrow(sets, "doc_id long, line int, words binary"))
    named = {s: found.withColumnsRenamed({c: f"{s}_{c}" for c in found.columns}) for s in "ab"}
    return (pairs.join(named["b"], ["b_doc_id", "b_line"]).join(named["a"], ["a_doc_id", "a_line"])
            .select("a_doc_id", "a_line", "b_doc_id", "b_line", "a_words", "b_words")
            .mapInArrow(compare, "a_doc_id long, a_line int, b_doc_id long, b_line int"))


def repeated_lines(spark: SparkSession, docs: DataFrame, num: int = 4, den: int = 5) -> DataFrame:
    """(doc_id, line) of every line that is similar to an earlier one.

    Lines end at ``\\n`` and are numbered from 0; earlier means a smaller doc_id,
    or a smaller number in the same document. Two lines are similar if the
    Jaccard similarity of their word sets is at least ``num / den``. It does not
    matter whether the earlier line repeats another one itself. Lines without
    words, and documents with a null text or doc_id, repeat nothing.
    """
    saved = saver(spark, work_dir(spark, "lines"))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null").withColumn("slot", id_slot())
    rarity = token_rarity(docs, _tokens)
    found = saved(_partners(_prefix_rows(docs, rarity, num, den), num, den), "found")
    later = [F.col("b_doc_id").alias("doc_id"), F.col("b_line").alias("line")]
    copies = found.where(F.col("kind") == _COPY).select(later)
    tried = saved(found.where(F.col("kind") == _CANDIDATE).select(_PAIR).distinct(), "tried")
    near = saved(_verified(docs, tried, num, den, lambda sets: saved(sets, "tried_sets")).select(later).distinct(), "near")
    gone = copies.union(near)

    # Lines with more candidates, none of those tried being similar, meet all earlier ones that share a token.
    left = saved(found.where(F.col("kind") == _MORE).select(later).distinct().join(near, _LINE, "left_anti"), "open")
    if left.take(1):
        own = saved(_prefix_rows(docs, rarity, num, den, only_lines=marked_ids(left, _line_slot()))
                    .join(left, _LINE, "left_semi"), "open_rows")
        # Lines of similar length only: those left are mostly long, most others short. A band ends where the length doubles.
        band, reach = F.length(F.bin("size")), next(n for n in range(den.bit_length() + 1) if num << n >= den)
        asked = own.select("token", F.explode(F.sequence(band - reach, band + reach)).alias("band")).distinct()
        tokens = marked_ids(asked, F.pmod(F.pmod("token", F.lit(MARKS)) + F.col("band") * _BAND_STEP, F.lit(MARKS)))
        others = (_prefix_rows(docs, rarity, num, den, only_tokens=tokens).withColumn("band", band)
                  .join(asked, ["token", "band"], "left_semi").groupBy("token", "size", "whole", "bits", "other_bits", "pos")
                  .agg(F.min(F.struct(*_LINE)).alias("at")).select("token", "size", "bits", "other_bits", "pos", "at.*"))
        rest = (others.alias("x").join(own.alias("y"), "token")
                .where("struct(x.doc_id, x.line) < struct(y.doc_id, y.line)").where(_candidate("x", "y", num, den))
                .select(*(F.col(f"{t}.{c}").alias(f"{s}_{c}") for s, t in zip("ab", "xy") for c in _LINE)).distinct()
                .join(tried, _PAIR, "left_anti"))
        gone = gone.union(_verified(docs, saved(rest, "rest"), num, den, lambda sets: saved(sets, "rest_sets")).select(later))
    return gone.distinct()


def without_repeated_lines(spark: SparkSession, docs: DataFrame, num: int = 4, den: int = 5) -> DataFrame:
    """``docs`` without the lines that ``repeated_lines`` finds, in ``text``, and with ``lines_removed``.

    Other columns stay as they are; one named ``lines_removed`` is replaced. A
    null text stays null. Rows that repeat a doc_id lose the same line numbers.
    """
    own = max(docs.columns, key=len) + "_gone"  # no column of docs has this name
    gone = (repeated_lines(spark, docs, num, den).groupBy("doc_id").agg(F.collect_set("line").alias(own)))
    kept = F.expr(f"array_join(filter(split(text, '\\n', -1), (x, i) -> not array_contains(`{own}`, i)), '\\n')")
    return (docs.join(gone, "doc_id", "left")
            .withColumn("text", F.when(F.col(own).isNull(), F.col("text")).otherwise(kept))
            .withColumn("lines_removed", F.coalesce(F.size(own), F.lit(0))).drop(own))
