"""Token ids of whole texts, encoding each distinct stretch of a batch once.

Byte-level vocabularies split a text before they merge bytes: a stretch never
reaches over white space that is followed by something else. Cutting the text
at such places therefore leaves its ids as they are, and most stretches are
repeated words whose ids are then looked up.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from msglake.llm.words import SPACE, distinct_pieces, text_bytes

_TOGETHER = 5_000  # pieces that are encoded as one text

_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
# First bytes of a character that surely isn't white space: printable ASCII, and
# the multi-byte ones but those whose blocks hold white space (C2, E1, E2, E3).
_SOLID = np.zeros(256, bool)
_SOLID[[*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = True
_SPACED = re.compile(rb"\x20[\x21-\x7e\xc3-\xe0\xe4-\xf4]").match


class Ids(NamedTuple):
    """``ids[starts[r]:starts[r + 1]]`` are the token ids of row r."""

    starts: np.ndarray
    ids: np.ndarray


def default_tokenizer(name: str = "byte_bpe_50k.json") -> str:
    """The path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def _load(definition: str):
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    added = [t.content.encode() for t in tokenizer.get_added_tokens_decoder().values()]
    return tokenizer, {}, re.compile(b"|".join(map(re.escape, added)) or b"(?!)").finditer


def id_type(definition: str) -> np.dtype:
    """The smallest type that holds every id of the vocabulary."""
    return np.dtype("<u2" if _load(definition)[0].get_vocab_size() <= 1 << 16 else "<u4")


@lru_cache(maxsize=2)
def _id_bytes(definition: str) -> np.ndarray:
    """How many bytes each id stands for: a byte-level vocabulary writes each byte as one character."""
    vocabulary = _load(definition)[0].get_vocab()
    lengths = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
    lengths[list(vocabulary.values())] = [len(t) for t in vocabulary]
    return lengths


def encode(texts: pa.Array, definition: str, end_id: int | None = None, remembered: int = 200_000) -> Ids:
    """Token ids of every whole row; null counts as empty. ``end_id`` is appended to each row.

    The process keeps the ids of up to ``remembered`` pieces for later calls.

    ``definition`` is the text of a tokenizers JSON file with a byte-level split,
    read once where the job is declared, so that executors need no file.
    """
    tokenizer, known, added = _load(definition)
    dtype = id_type(definition)
    data, rows = text_bytes(texts)
    # A token that was added to the vocabulary is found before the text is split, and may take white space with it.
    whole = np.searchsorted(rows, [m.start() for m in added(data)], side="right") - 1
    at = _cuts(data, rows, np.unique(whole))
    codes, pieces = distinct_pieces(data, at)
    new = [p for p in pieces if p not in known]
    fresh = {}
    for k in range(0, len(new), _TOGETHER):
        fresh.update(_piece_ids(new[k:k + _TOGETHER], definition, dtype))
    coded = [fresh[p] if p in fresh else known[p] for p in pieces]
    known.update(islice(fresh.items(), max(0, remembered - len(known))))
    if end_id is not None:  # one piece more behind each row
        ends = np.searchsorted(at, rows[1:])
        codes = np.insert(codes, ends, len(coded))
        coded.append(np.array([end_id], dtype).tobytes())
        edges = np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])
    else:
        edges = np.searchsorted(at, rows)
    if not len(codes):
        return Ids(np.zeros(len(rows), np.int64), np.zeros(0, dtype))
    laid = pa.array(coded, pa.large_binary()).take(pa.array(codes))
    offsets = np.frombuffer(laid.buffers()[1], np.int64)[: len(laid) + 1]
    ids = np.frombuffer(laid.buffers()[2] or b"", dtype, int(offsets[-1]) // dtype.itemsize)
    return Ids(offsets[edges] // dtype.itemsize, ids)


def _piece_ids(pieces: list[bytes], definition: str, dtype: np.dtype) -> Iterator[tuple[bytes, bytes]]:
    """Each piece with its ids.

    Pieces are encoded as one text where they can be cut apart again, which
    spares a call for each: they start with a solid character, with one space or
    a new line of its own before it. As ids stand for bytes, their lengths tell
    where a piece ends.
    """
    tokenizer, _, added = _load(definition)
    spaced = [bool(_SPACED(p)) for p in pieces]
    joined = [p for p, s in zip(pieces, spaced) if s] + [b"\n" + p for p, s in zip(pieces, spaced) if not s and _SOLID[p[0]]]
    text = b"".join(joined)
    if joined and not any(added(text)):
        ids = np.array(tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)[0].ids, dtype)
        ends = np.cumsum(_id_bytes(definition)[ids])
        wanted = np.cumsum([len(p) for p in joined])
        last = np.searchsorted(ends, wanted)
        if len(ids) and last[-1] < len(ends) and np.array_equal(ends[last], wanted):
            data, width, a = ids.tobytes(), dtype.itemsize, 0
            for p, b in zip(joined, ((last + 1) * width).tolist()):
                yield (p[1:], data[a + width:b]) if p[0] == 0x0A else (p, data[a:b])
                a = b
            pieces = [p for p, s in zip(pieces, spaced) if not s and not _SOLID[p[0]]]
    found = tokenizer.encode_batch_fast([p.decode() for p in pieces], add_special_tokens=False)
    yield from ((p, np.array(e.ids, dtype).tobytes()) for p, e in zip(pieces, found))


def _cuts(data: np.ndarray, rows: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Ascending byte positions where the text may be cut without changing its ids; the rows ``whole`` are not cut."""
    cut = np.zeros(len(data) + 1, bool)
    if len(data) > 1:
        before = ((data[:-1] == 0x20) | (data[:-1] == 0x0A)) & _SOLID[data[1:]]
        heads = rows[(rows > 0) & (rows < len(data))]
        before[heads - 1] = False  # what follows is another row
        cut[:-2] |= before  # before the last white space of a run
        cut[1:-1] |= before & (data[:-1] == 0x0A)  # a new line stands alone, a space joins what follows
        cut[1:-1] |= _LETTER[data[:-1]] & ((data[1:] == 0x2E) | (data[1:] == 0x2C))
    for row in whole:
        cut[rows[row]:rows[row + 1]] = False
    cut[rows] = True  # also the end, which is dropped
    return np.flatnonzero(cut[:-1])
