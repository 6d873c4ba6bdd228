"""Finds benchmark questions in documents, also with other numbers, names or units.

Texts are turned into templates: numbers with their units and names of one or
more words become typed placeholders. Documents and questions that share
windows of a template are joined on them. A re-parameterised copy replaces each
value by one other value throughout; matches that don't are chance.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msglake.llm.words import chunks, hashed, windows, words

WINDOW = 8
SHORTEST = 4
_MAP_BITS = 24
# Letters of scripts that put no space between words: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
_UNSPACED = "([\\u0e00-\\u0eff\\u1000-\\u109f\\u1780-\\u17ff\\u3040-\\u30ff\\u3400-\\u9fff])"

# Units of measure, currency and time that may stand behind a number.
UNITS = frozenset("""mm cm m km in ft yd mi g kg mg t lb lbs oz ml l s sec min h hr hrs hz khz mhz ghz w kw kwh v a j kj
    n pa kpa k c f usd eur gbp percent inch inches foot feet yard yards mile miles meter meters metre metres
    kilometer kilometers kilometre kilometres centimeter centimeters gram grams kilogram kilograms pound pounds
    ounce ounces ton tons liter liters litre litres gallon gallons second seconds minute minutes hour hours
    day days week weeks month months year years dollar dollars cent cents euro euros degree degrees""".split())
_NUMBER = re.compile(r"[+-]?[$€£]?\d[\d.,:/]*(%|[a-z]{1,3})?")
_LITERAL, _NUM, _NAME = range(3)
_RESULT = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("covered", pa.float64()), ("reworded", pa.bool_())])


def _classes(vocabulary: list[bytes]):
    """Per distinct word: its bare form, kind of slot if it always is one, whether it may be a name or a unit, and if it ends a sentence or a phrase."""
    bare, kind, capital, unit, ends, halts = [], [], [], [], [], []
    for word in vocabulary:
        text = word.decode("utf-8", "replace")
        core = text.strip(".,;:!?\"'()[]{}«»“”‘’…¿¡") or text
        low = core.lower()
        bare.append(low)
        kind.append(_NUM if _NUMBER.fullmatch(low) else _LITERAL)
        unit.append(low in UNITS)
        capital.append(core[:1].isupper() and (len(core) == 1 or core[1:].islower()))
        last = text.rstrip("\"')]»”’")[-1:]
        ends.append(last in ".!?:…")
        halts.append(last in ".!?:…,;")
    return bare, np.array(kind, np.int8), *(np.array(x, bool) for x in (capital, unit, ends, halts))


def _templates(part: pa.RecordBatch, width: int, known: np.ndarray | None = None):
    """Template windows of each row: (row, position, hash, whether it is firm, value of each slot), without those that are mostly slots.

    A capitalised word that opens a sentence may be a name or not. Windows with
    such words are given twice: once with the words as they are, and once, not
    firm, with all of them as names. Adjoining name words are one name, and a
    unit belongs to the number before it; positions count words after that.
    Windows with such values are also given by their single words, so that a
    short question has some. The value of a name is its last word, as a
    capitalised word before it may belong to the text around.
    """
    found = words(part.column("text"), lower=False)
    if not len(found.codes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, bool), []
    bare, kinds, capital, unit, ends, halts = _classes(found.vocabulary)
    codes, starts = found.codes, found.starts
    sure = kinds[codes]
    opens = np.ones(len(codes), bool)
    opens[1:] = ends[codes[:-1]]
    opens[starts[:-1][starts[:-1] < len(codes)]] = True
    named = (sure == _LITERAL) & capital[codes]
    sure[named & ~opens] = _NAME
    follows = ~opens
    follows[1:] &= ~halts[codes[:-1]]
    measured = np.zeros(len(codes), bool)
    measured[1:] = follows[1:] & unit[codes[1:]] & (sure[:-1] == _NUM)
    sure[measured] = _NUM
    own = hashed([w.encode() for w in bare])
    typed = hashed([b"\0", b"\0number", b"\0name"])
    free = np.where(named, _NAME, sure)

    def inner(kind):
        """Words that belong to the one before."""
        out = measured.copy()
        out[1:] |= follows[1:] & (kind[1:] == _NAME) & (kind[:-1] == _NAME)
        return out

    heads = np.flatnonzero(~inner(free))
    place = np.searchsorted(heads, np.arange(len(codes)), "right") - 1
    origin = np.searchsorted(heads, starts)
    parts = []
    # Each form but the first gives only windows that hold a word it reads in another way.
    for form, (firm, kind, joined, other) in enumerate(((True, sure, inner(sure), None),
                                                        (True, sure, np.zeros(len(codes), bool), inner(sure)),
                                                        (False, free, inner(free), named & opens))):
        head = np.flatnonzero(~joined)
        ends_at = np.append(head, len(codes))
        kind, begins = kind[head], np.searchsorted(head, starts)
        hashes, edges = windows(np.where(kind == _LITERAL, own[codes[head]], typed[kind]), begins, width)
        if form == 1:  # single words match single words only
            hashes = ~hashes
        row = np.repeat(np.arange(len(starts) - 1), np.diff(edges))
        at = np.arange(len(hashes)) - edges[:-1][row]
        keep = np.diff(begins)[row] >= width
        if known is not None:
            keep &= known[(hashes >> np.uint64(64 - _MAP_BITS)).astype(np.int64)]
        keep = np.flatnonzero(keep)
        first = begins[row[keep]] + at[keep]
        slots = np.concatenate([[0], np.cumsum(kind != _LITERAL)])
        told = (slots[first + width] - slots[first]) * 2 <= width
        if other is not None:
            others = np.concatenate([[0], np.cumsum(other)])
            told &= others[ends_at[first + width]] > others[ends_at[first]]
        keep, first = keep[told], first[told]
        said = [{str(k): "".join(bare[c] for c in codes[ends_at[k + f] if kind[k + f] == _NUM else ends_at[k + f + 1] - 1:ends_at[k + f + 1]])
                 for k in range(width) if kind[k + f]} for f in first.tolist()]
        parts.append((row[keep], place[head[first]] - origin[row[keep]], hashes[keep], np.full(len(keep), firm), said))
    *arrays, said = zip(*parts)
    return *(np.concatenate(a) for a in arrays), [x for one in said for x in one]


def _windows(texts: DataFrame, width: int, known=None) -> DataFrame:
    """(id, pos, template, firm, slots) of the template windows in ``texts`` (id, text)."""

    def cut(batches):
        bits = None if known is None else np.unpackbits(np.frombuffer(known.value, np.uint8)).astype(bool)
        for batch in batches:
            for part in chunks(batch):
                row, at, hashes, firm, said = _templates(part, width, bits)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(row)), pa.array(at, pa.int32()), pa.array(hashes.view(np.int64)),
                     pa.array(firm), pa.array([list(s.items()) for s in said], pa.map_(pa.string(), pa.string()))],
                    ["id", "pos", "template", "firm", "slots"])

    return texts.mapInArrow(cut, "id long, pos int, template long, firm boolean, slots map<string,string>")


def _places(matches: list[dict]) -> dict[int, tuple[set[int], dict[str, str]]]:
    """Per shift between document and question: the question's windows found there, and the counterpart of each value.

    Shifts at which firm windows give a value two counterparts are left out.
    Other windows only add what these lack, if they agree with what is known.
    """
    places, torn = {}, set()
    for m in sorted(matches, key=lambda m: (not m["firm"], m["shift"], m["pos"])):
        held, values = places.setdefault(m["shift"], (set(), {}))
        if not m["firm"] and m["pos"] in held:
            continue
        said = {s["key"]: s["value"] for s in m["said"]}
        pairs = [(a["value"], said.get(a["key"])) for a in m["asked"]]
        merged = dict(pairs)
        if all(merged[a] == b == values.get(a, b) for a, b in pairs):
            held.add(m["pos"])
            values.update(merged)
        elif m["firm"]:
            torn.add(m["shift"])
    return {shift: place for shift, place in places.items() if shift not in torn}


def _joined(places: dict[int, tuple[set[int], dict[str, str]]], reach: int) -> list[tuple[int, bool]]:
    """Around each place, how many of the question's windows are found up to ``reach`` words off, and whether a value differs.

    Words put in or left out move what follows to another shift. Places that
    give a value another counterpart do not belong together.
    """
    out = []
    for shift, (held, values) in places.items():
        held, values = set(held), dict(values)
        near = [places[k] for k in range(shift - reach, shift + reach + 1) if k != shift and k in places]
        for more, other in sorted(near, key=lambda p: -len(p[0])):
            if not more <= held and all(values.get(a, b) == b for a, b in other.items()):
                held |= more
                values |= other
        out.append((len(held), any(a != b for a, b in values.items())))
    return out


def leaks(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW, share: float = 0.5) -> DataFrame:
    """Documents (doc_id, text) that hold a question of ``benchmark`` (item_id, text).

    Returns doc_id, item_id, ``covered`` (share of the question's template
    windows found in one place, words put in or left out aside) and ``reworded`` (whether a number, name or
    unit differs). A question counts as held if at least ``share`` of its
    windows are, and each of its values has one counterpart in the document.
    Questions with ``width`` words or fewer count as held only if they are there
    whole, with the same values; those with fewer than ``SHORTEST`` words are too
    short to tell and match nothing, as do null texts and ids. In scripts without
    spaces between words every letter is a word. Repeated rows count once.
    """
    spaced = F.regexp_replace("text", _UNSPACED, " $1 ").alias("text")
    docs = docs.select(F.col("doc_id").cast("long").alias("id"), spaced).where("id is not null")
    items = (benchmark.select(F.col("item_id").cast("long").alias("id"), spaced).where("id is not null")
             .withColumn("n", F.size(F.split(F.trim(F.regexp_replace("text", r"\s+", " ")), " "))))
    found = _held(docs, items.where(F.col("n") > width), width, share)
    for n, in items.where(F.col("n").between(SHORTEST, width)).select("n").distinct().collect():  # up to ``width`` lengths
        found = found.union(_held(docs, items.where(F.col("n") == n), n, 1.0).where("not reworded"))
    return found


def _held(docs: DataFrame, items: DataFrame, width: int, share: float) -> DataFrame:
    """The result of ``leaks`` for texts (id, text), by windows of ``width`` words."""
    spark = docs.sparkSession
    asked = _windows(items.select("id", "text"), width).dropDuplicates(["id", "pos", "template"])
    # A map of fixed size drops nearly all other windows before anything is shuffled; the join below is exact.
    places = (asked.select(F.shiftrightunsigned("template", 64 - _MAP_BITS).cast("int").alias("p")).distinct().toPandas()["p"])
    marks = np.zeros(1 << _MAP_BITS, bool)
    marks[places.to_numpy(np.int64)] = True
    known = spark.sparkContext.broadcast(np.packbits(marks).tobytes())

    found = _windows(docs, width, known)
    matches = (found.alias("d").join(asked.alias("q"), "template")
               .groupBy(F.col("d.id").alias("doc_id"), F.col("q.id").alias("item_id"))
               .agg(F.collect_set(F.struct(
                   (F.col("d.pos") - F.col("q.pos")).alias("shift"), F.col("q.pos").alias("pos"), (F.col("d.firm") & F.col("q.firm")).alias("firm"),
                   F.map_entries("q.slots").alias("asked"), F.map_entries("d.slots").alias("said"))).alias("matches")))
    sizes = asked.groupBy(F.col("id").alias("item_id")).agg(F.countDistinct("pos").alias("size"))

    def judge(batches):
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                places = _joined(_places(row["matches"]), max(width, row["size"] // 2))
                found = [(n / row["size"], reworded) for n, reworded in places if n >= share * row["size"]]
                if found:
                    rows.append((row["doc_id"], row["item_id"], max(c for c, _ in found), all(r for _, r in found)))
            yield pa.RecordBatch.from_pylist([dict(zip(_RESULT.names, r)) for r in rows], _RESULT)

    return matches.join(sizes, "item_id").mapInArrow(judge, "doc_id long, item_id long, covered double, reworded boolean")
