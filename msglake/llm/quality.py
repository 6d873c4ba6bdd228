"""Text quality from document statistics, by gradient-boosted trees.

``statistics`` measures whole texts (letters, symbols, repeated words and lines)
in array operations over many documents at once. ``train`` fits trees by
histograms: every statistic is cut into bins, and a node's best split comes from
sums of gradients per bin. A trained model is a few flat arrays in which the
children of node i are nodes 2i + 1 and 2i + 2, so a batch of documents walks
all trees together.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msglake.llm.words import SPACE, chunks, coded_words, text_bytes

# Kinds of bytes, counted per document.
_KINDS = ["lower", "upper", "digit", "blank", "line_end", "point", "symbol", "beyond_ascii"]
_KIND = np.full(256, 6, np.uint8)
_KIND[ord("a"):ord("z") + 1] = 0
_KIND[ord("A"):ord("Z") + 1] = 1
_KIND[ord("0"):ord("9") + 1] = 2
_KIND[SPACE] = 3
_KIND[[0x0A, 0x0D]] = 4
_KIND[[ord(c) for c in ".,;:?'\""]] = 5
_KIND[0x80:] = 7
_LINE_END = np.zeros(256, bool)
_LINE_END[[0x0A, 0x0D]] = True

STATISTICS = [*(f"share_{k}" for k in _KINDS), "log_bytes", "log_words", "word_bytes", "long_words", "words_like_previous",
              "distinct_words", "symbols_per_word", "log_lines", "words_per_line", "distinct_lines"]
_CHUNK_BYTES = 6_000_000


def _distinct(rows: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """How many different codes each row has."""
    n = len(rows) - 1
    own = np.unique(np.repeat(np.arange(n), np.diff(rows)) * (int(codes.max(initial=0)) + 1) + codes)
    return np.bincount(own // (int(codes.max(initial=0)) + 1), minlength=n)


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of STATISTICS for each text; null and empty texts have zeros."""
    data, rows = text_bytes(texts)
    n = len(texts)
    size = np.diff(rows)
    kinds = np.zeros((n, len(_KINDS)))
    filled = np.flatnonzero(size)
    if len(filled):
        kind = _KIND[data]
        for k in range(len(_KINDS)):
            kinds[filled, k] = np.add.reduceat(kind == k, rows[:-1][filled], dtype=np.int64)
    words, lines = coded_words(data, rows, SPACE), coded_words(data, rows, _LINE_END)
    row = np.repeat(np.arange(n), np.diff(words.rows))
    n_words, n_lines = np.diff(words.rows), np.diff(lines.rows)
    length = np.array([len(v) for v in words.vocabulary.to_pylist()], np.int64)[words.codes]
    again = np.zeros(len(row), bool)
    again[1:] = (words.codes[1:] == words.codes[:-1]) & (row[1:] == row[:-1])
    by_byte, by_word, by_line = np.maximum(size, 1), np.maximum(n_words, 1), np.maximum(n_lines, 1)
    return np.column_stack([
        kinds / by_byte[:, None], np.log1p(size), np.log1p(n_words), np.bincount(row, length, n) / by_word,
        np.bincount(row, length > 16, n) / by_word, np.bincount(row, again, n) / by_word, _distinct(words.rows, words.codes) / by_word,
        kinds[:, 6] / by_word, np.log1p(n_lines), n_words / by_line, _distinct(lines.rows, lines.codes) / by_line]).astype(np.float32)


class Trees(NamedTuple):
    """Complete binary trees of one depth; arrays are (trees, nodes) and (trees, leaves)."""

    feature: np.ndarray
    limit: np.ndarray  # a value above it goes to the second child
    leaf: np.ndarray
    base: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Of label 1, for each row of ``x``."""
        total, inner = np.full(len(x), self.base), self.feature.shape[1]
        tree = np.arange(len(self.feature))
        for a in range(0, len(x), 4096):
            part = x[a:a + 4096]
            node, row = np.zeros((len(part), len(tree)), np.int64), np.arange(len(part))[:, None]
            for _ in range(int(inner + 1).bit_length() - 1):
                node = 2 * node + 1 + (part[row, self.feature[tree, node]] > self.limit[tree, node])
            total[a:a + 4096] += self.leaf[tree, node - inner].sum(axis=1)
        return 0.5 * np.tanh(0.5 * total) + 0.5


def boosted(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64,
            least: float = 4.0, damping: float = 1.0) -> Trees:
    """Fits trees to labels 0 and 1 by second-order boosting of the logistic loss.

    A child needs a summed curvature of ``least`` / 4, about ``least`` undecided rows.
    """
    inner, wide = 2 ** depth - 1, x.shape[1]
    feature, limit = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf, np.float32)
    leaf = np.zeros((trees, inner + 1))
    share = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(share / (1 - share)))
    if len(y) == 0 or y.min() == y.max():
        return Trees(feature, limit, leaf, base)
    edges = [np.unique(np.quantile(x[:, k], np.arange(1, bins) / bins, method="lower")) for k in range(wide)]
    cell = np.column_stack([np.searchsorted(edges[k], x[:, k], side="left") + k * bins for k in range(wide)])
    score = np.full(len(y), base)
    for t in range(trees):
        p = 0.5 * np.tanh(0.5 * score) + 0.5
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, count = 2 ** level - 1, 2 ** level
            at = ((node - first)[:, None] * (wide * bins) + cell).ravel()
            g, h = (np.bincount(at, np.repeat(v, wide), count * wide * bins).reshape(count, wide, bins).cumsum(axis=2) for v in (slope, curve))
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g ** 2 / (h + damping) + (all_g - g) ** 2 / (all_h - h + damping) - all_g ** 2 / (all_h + damping)
            gain[(h < least / 4) | (all_h - h < least / 4)] = 0
            best = gain.reshape(count, -1).argmax(axis=1)
            for k in np.flatnonzero(gain.reshape(count, -1).max(axis=1) > 1e-9):
                f, cut = divmod(int(best[k]), bins)
                feature[t, first + k], limit[t, first + k] = f, edges[f][cut]
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[t, node]] > limit[t, node])
        g, h = (np.bincount(node - inner, v, inner + 1) for v in (slope, curve))
        leaf[t] = rate * g / (h + damping)
        score += leaf[t, node - inner]
    return Trees(feature, limit, leaf, base)


def train(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> Trees:
    """Fits trees on the texts of ``docs`` (doc_id, text) with a ``quality`` of 0 or 1 in ``labels`` (doc_id, quality).

    Learns from up to ``most`` labels taken by a hash of doc_id. That bounds what
    is broadcast to find their texts and what the driver holds; no other text is
    measured or moved. Rows with another or no label are not used. Without any
    usable label every score is one half.
    """
    def measure(batches):
        for batch in batches:
            for part in chunks(batch, size=_CHUNK_BYTES):
                found = statistics(part.column("text"))
                rows = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), len(STATISTICS))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("quality"), rows.cast(pa.list_(pa.float32()))],
                                                 ["doc_id", "quality", "x"])

    picked = (labels.where("quality in (0, 1) and doc_id is not null")
              .select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality")).distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most))
    found = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(picked), "doc_id")
             .mapInArrow(measure, "doc_id long, quality int, x array<float>").toArrow())
    x = found.column("x").combine_chunks().flatten().to_numpy().reshape(-1, len(STATISTICS))
    y = found.column("quality").to_numpy()
    order = np.lexsort((*x.T, y, found.column("doc_id").to_numpy()))  # does not depend on tasks
    return boosted(x[order], y[order].astype(np.float64))


def predict(docs: DataFrame, trees: Trees) -> DataFrame:
    """doc_id, score (0 to 1, higher for better texts) and predicted (1 from one half on) of every whole text of ``docs``.

    Null and empty texts are scored by their statistics, which are all zero.
    """
    def label(batches):
        for batch in batches:
            for part in chunks(batch, size=_CHUNK_BYTES):
                score = trees.probability(statistics(part.column("text")))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(score), pa.array((score >= 0.5).astype(np.int32))],
                                                 ["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(label, "doc_id long, score double, predicted int")


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document is kept from training: one in three, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))
