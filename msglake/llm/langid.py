"""Language identification by a small recurrent network over bytes.

A bidirectional gated recurrent network reads the bytes of a word in both
directions and gives every byte position a probability for each language. A
document's probabilities are the mean over all positions of its whole text, but
for numbers and the punctuation around words.
States start anew at each word, so a word that appears again need not be read
again: a batch runs its distinct words only.

Training is plain numpy: backpropagation through time with Adam on a sample of
labelled words whose size is a parameter. Prediction runs in Spark's tasks.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msglake.llm.words import chunks, words

UNDETERMINED = "und"
LONGEST = 24  # a longer word is read in pieces of so many bytes
_REMEMBERED = 150_000
_CHUNK = 2_000_000  # bytes of text that are read at once; each word takes a number per language
_HAS_LETTER = re.compile(rb"[A-Za-z\x80-\xff]").search


class Network(NamedTuple):
    languages: list[str]
    weights: dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _start(n_languages: int, hidden: int, rng: np.random.Generator) -> dict[str, np.ndarray]:
    def normal(*shape):
        return (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

    w = {"embed": normal(256, hidden) * 8, "w_out": normal(2 * hidden, n_languages), "b_out": np.zeros(n_languages, np.float32)}
    for way in ("", "_back"):
        w |= {f"w_in{way}": normal(hidden, 3 * hidden), f"w_state{way}": normal(hidden, 3 * hidden),
              f"bias{way}": np.zeros(3 * hidden, np.float32)}
    return w


def _run(x: np.ndarray, on: np.ndarray, w: dict, way: str) -> tuple[np.ndarray, list]:
    """States after each step (steps, words, hidden), and what backpropagation needs. Steps outside ``on`` keep the state."""
    steps, n = x.shape
    size = w["embed"].shape[1]
    # The input's part of all gates depends on the byte alone.
    table = w["embed"] @ w[f"w_in{way}"] + w[f"bias{way}"]
    h, states, seen = np.zeros((n, size), np.float32), np.empty((steps, n, size), np.float32), []
    for t in range(steps) if not way else range(steps - 1, -1, -1):
        given, own = table[x[t]], h @ w[f"w_state{way}"]
        gates = _sigmoid(given[:, : 2 * size] + own[:, : 2 * size])
        update, reset = gates[:, :size], gates[:, size:]
        new = np.tanh(given[:, 2 * size:] + reset * own[:, 2 * size:])
        seen.append((t, h, update, reset, new, own[:, 2 * size:]))
        h = np.where(on[t][:, None], update * h + (1 - update) * new, h)
        states[t] = h
    return states, seen


def position_probabilities(pieces: np.ndarray, on: np.ndarray, w: dict) -> np.ndarray:
    """(steps, words, languages) for bytes ``pieces`` (steps, words), of which those in ``on`` count."""
    both = np.concatenate([_run(pieces, on, w, "")[0], _run(pieces, on, w, "_back")[0]], axis=2)
    scores = both @ w["w_out"] + w["b_out"]
    scores = np.exp(scores - scores.max(axis=2, keepdims=True))
    return scores / scores.sum(axis=2, keepdims=True)


def gradients(x: np.ndarray, on: np.ndarray, y: np.ndarray, w: dict) -> tuple[float, dict[str, np.ndarray]]:
    """Mean cross-entropy over all positions, and its gradients by backpropagation through time."""
    size = w["embed"].shape[1]
    runs = {way: _run(x, on, w, way) for way in ("", "_back")}
    both = np.concatenate([runs[""][0], runs["_back"][0]], axis=2)
    scores = both @ w["w_out"] + w["b_out"]
    p = np.exp(scores - scores.max(axis=2, keepdims=True))
    p /= p.sum(axis=2, keepdims=True)
    count = on.sum()
    loss = -float((np.log(p[:, np.arange(len(y)), y] + 1e-9) * on).sum() / count)
    p[:, np.arange(len(y)), y] -= 1
    d_scores = p * (on[:, :, None] / count)
    g = {"w_out": both.reshape(-1, both.shape[2]).T @ d_scores.reshape(-1, d_scores.shape[2]), "b_out": d_scores.sum((0, 1))}
    d_both = d_scores @ w["w_out"].T
    g["embed"] = np.zeros_like(w["embed"])
    for k, way in enumerate(("", "_back")):
        w_state = w[f"w_state{way}"]
        d_given, d_state = np.zeros((*x.shape, 3 * size), np.float32), np.zeros_like(w_state)
        dh = np.zeros((x.shape[1], size), np.float32)
        for t, before, update, reset, new, own in reversed(runs[way][1]):
            dh = dh + d_both[t, :, k * size:(k + 1) * size]
            here = on[t][:, None]
            d = np.where(here, dh, 0)
            d_new = d * (1 - update) * (1 - new * new)
            d_update = d * (before - new) * update * (1 - update)
            d_reset = d_new * own * reset * (1 - reset)
            d_own = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
            d_given[t] = np.concatenate([d_update, d_reset, d_new], axis=1)
            d_state += before.T @ d_own
            dh = np.where(here, d * update, dh) + d_own @ w_state.T
        order = np.argsort(x, axis=None)
        used, first = np.unique(x.ravel()[order], return_index=True)
        d_table = np.zeros((256, 3 * size), np.float32)
        d_table[used] = np.add.reduceat(d_given.reshape(-1, 3 * size)[order], first)
        g[f"w_state{way}"] = d_state
        g[f"bias{way}"] = d_table.sum(0)
        g[f"w_in{way}"] = w["embed"].T @ d_table
        g["embed"] += d_table @ w[f"w_in{way}"].T
    return loss, g


def _letters(word: bytes) -> bytes:
    """A word without the punctuation around it; nothing if it has no letter."""
    return word.strip(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~") if _HAS_LETTER(word) else b""


def _cut(vocabulary: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words as columns of bytes, in pieces of at most LONGEST: (bytes, which count, word of each piece)."""
    pieces = [(k, v[a:a + LONGEST]) for k, v in enumerate(vocabulary) for a in range(0, len(v), LONGEST)]
    steps = max((len(p) for _, p in pieces), default=0)
    flat = np.frombuffer(b"".join(p.ljust(steps, b"\0") for _, p in pieces), np.uint8).reshape(len(pieces), steps)
    length = np.array([len(p) for _, p in pieces], np.int64)
    return flat.T, np.arange(steps)[:, None] < length[None, :], np.array([k for k, _ in pieces], np.int64)


def _spread(codes: np.ndarray, most: int = 1000) -> np.ndarray:
    """Up to ``most`` of the words, evenly spaced from the first to the end."""
    return codes[::max(1, -(-len(codes) // most))]


def train(labelled: DataFrame, documents_each: int = 400, hidden: int = 16, steps: int = 300, batch: int = 256,
          seed: int = 7) -> Network:
    """Fits a network on ``labelled`` (doc_id, text, lang).

    The sample is ``documents_each`` documents of every language, taken by a
    hash of doc_id, with up to 1,000 words spread over each, which bounds what
    the driver holds.
    Rows with a null text or language are not used. Without any labelled row the network knows no language.
    """
    usable = labelled.where("lang is not null and text is not null")
    languages = sorted(r["lang"] for r in usable.select("lang").distinct().collect())
    if not languages:
        return Network([], {})
    picked = None  # by id alone, so that only the sample's texts are read
    for lang in languages:
        part = usable.where(F.col("lang") == lang).select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents_each)
        picked = part if picked is None else picked.union(part)

    def spread(batches):
        for batch in batches:
            found = words(batch.column("text"))
            lists = []
            for a, b in zip(found.starts, found.starts[1:]):
                lists.append([w[:LONGEST] for w in (_letters(found.vocabulary[c]) for c in _spread(found.codes[a:b])) if w])
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(lists, pa.list_(pa.binary()))], ["lang", "words"])

    rows = (usable.join(F.broadcast(picked.distinct()), "doc_id", "left_semi").select("lang", "text")
            .mapInArrow(spread, "lang string, words array<binary>").toArrow())
    by_lang = {lang: [] for lang in languages}
    for lang, found in zip(rows.column("lang").to_pylist(), rows.column("words").to_pylist()):
        by_lang[lang] += found
    languages = [lang for lang in languages if by_lang[lang]]
    if not languages:
        return Network([], {})
    by_lang = [sorted(by_lang[lang]) for lang in languages]  # in an order that does not depend on tasks
    rng = np.random.default_rng(seed)
    w = _start(len(languages), hidden, rng)
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for step in range(1, steps + 1):
        y = rng.integers(0, len(languages), batch)
        x, on, _ = _cut([by_lang[k][rng.integers(0, len(by_lang[k]))] for k in y])
        _, g = gradients(x, on, y, w)
        rate = 0.01 * min(1.0, 2 * (1 - step / (steps + 1)))
        for k in w:
            mean[k] = 0.9 * mean[k] + 0.1 * g[k]
            square[k] = 0.99 * square[k] + 0.01 * g[k] ** 2
            w[k] = (w[k] - rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return Network(languages, w)


def predict(docs: DataFrame, network: Network) -> DataFrame:
    """doc_id, lang_pred and score of every whole text of ``docs`` (doc_id, text).

    ``score`` is the mean probability of the predicted language over all byte
    positions. A text that is null or has no letter is ``und`` with score 0;
    so is every text if the network knows no language.
    """
    languages, weights = np.array([*network.languages, UNDETERMINED]), network.weights
    known = len(network.languages)

    def word_sums(vocabulary: list[bytes]) -> np.ndarray:
        """Per word, the sum of its positions' probabilities, and their number."""
        sums = np.zeros((len(vocabulary), known + 1))
        order = sorted(range(len(vocabulary)), key=lambda k: len(vocabulary[k]))  # words of one length together
        for a in range(0, len(order), 512):
            lot = order[a:a + 512]
            x, on, word = _cut([vocabulary[k] for k in lot])
            if x.size:
                at = np.array(lot)[word]
                np.add.at(sums, (at, slice(0, known)), (position_probabilities(x, on, weights) * on[:, :, None]).sum(0))
                np.add.at(sums, (at, known), on.sum(0))
        return sums

    def label(batches):
        place, table = {}, np.zeros((0, known + 1))  # of the words read so far
        for batch in batches:
            for part in chunks(batch, size=_CHUNK):
                found = words(part.column("text"))
                vocabulary = [_letters(v) for v in found.vocabulary]
                if len(place) > _REMEMBERED:
                    place, table = {}, table[:0]
                new = list(dict.fromkeys(v for v in vocabulary if v not in place))
                place.update(zip(new, range(len(place), len(place) + len(new))))
                table = np.concatenate([table, word_sums(new)]) if known else np.zeros((len(place), 1))
                own = np.array([place[v] for v in vocabulary], np.int64)
                sums = np.concatenate([np.zeros((1, known + 1)), np.cumsum(table[own[found.codes]], axis=0)])
                total = sums[found.starts[1:]] - sums[found.starts[:-1]]
                mean = total[:, :known] / np.maximum(total[:, known:], 1)
                read = part.column("letters").to_numpy(zero_copy_only=False).astype(bool) & (known > 0)
                best = np.where(read, mean.argmax(1) if known else 0, known)
                score = np.where(read, np.clip(mean.max(1), 0, 1) if known else 0.0, 0.0)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(languages[best]), pa.array(score)],
                                                 ["doc_id", "lang_pred", "score"])

    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                      F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    return own.mapInArrow(label, "doc_id long, lang_pred string, score double")


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document is kept from training: one in four, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))
