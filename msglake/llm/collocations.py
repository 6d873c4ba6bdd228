"""Mines fixed phrases of a corpus: words that stand together more often than apart.

Phrases are counted by dynamic itemset counting. The corpus is cut into shards
that are scanned in turn, again and again. Words are counted from the first
shard on. As soon as both phrases that a longer one is made of (all its words
but the last, all but the first) have been seen ``threshold`` times, the longer
one is counted too, from the next shard on until each shard was scanned once.
So lengths overlap, and a phrase's count is exact when its cycle ends.

What a scan must know of the counts so far is when a phrase reached the
threshold. That is kept in a table of one byte per slot, a phrase's slot coming
from its hash, so its size doesn't depend on the corpus. Phrases that share a
slot only start to be counted earlier; every count still covers each shard once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from msglake.config import work_dir
from msglake.llm.files import remove
from msglake.llm.words import chunks, coded_words, hashed, mixed, text_bytes, word_hashes

UNDETERMINED = "und"
LONGEST = 4
_NEVER = 255
_BREAK = np.zeros(256, bool)  # ends a piece of text, which no phrase crosses
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_GAP = _BREAK.copy()
_GAP[[0x20, 0x09]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_FACTORS = mixed(np.arange(1, LONGEST + 1, dtype=np.uint64)) | np.uint64(1)
_CHUNK_BYTES = 6_000_000
_WORDS = ["lang", "codes", "linked", "vocabulary", "shard"]
_ROW = "lang string, codes binary, linked binary, vocabulary binary"
_ENCODED = pa.schema([("lang", pa.string()), *((c, pa.binary()) for c in _WORDS[1:4]), ("shard", pa.int32())])
_COUNTS = "lang string, phrase string, words int, start int, slot long, count long"


def _encoded(part: pa.RecordBatch):
    """The words of some documents, as one row per language: codes, the words they stand for, and which words a phrase may go on from."""
    langs = part.column("lang").dictionary_encode()
    own = langs.indices.to_numpy()
    for k, lang in enumerate(langs.dictionary.to_pylist()):
        data, rows = text_bytes(part.column("text").filter(pa.array(own == k)))
        data = _LOWER[data]
        found = coded_words(data, rows, _GAP)
        if not len(found.codes):
            continue
        piece = np.cumsum(_BREAK[data], dtype=np.int64)[found.begin]
        linked = np.append(piece[1:] == piece[:-1], False)
        ends = found.rows[1:]
        linked[ends[ends > 0] - 1] = False
        yield lang, found.codes.astype(np.int32).tobytes(), np.packbits(linked).tobytes(), b" ".join(found.vocabulary.to_pylist())


def _grouped(codes: np.ndarray, at: np.ndarray, words: int, full: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of the phrases that start at ``at``: the place in ``at`` of one of each kind, and how often it occurs.

    Phrases are sorted by their hashes and told apart by their words, so a
    hash that two of them share splits a count but never merges two.
    """
    order = np.argsort(full)
    at = at[order]
    new = np.zeros(len(at), bool)
    new[:1] = True
    for k in range(words):
        own = codes[at + k]
        new[1:] |= own[1:] != own[:-1]
    first = np.flatnonzero(new)
    return order[first], np.diff(np.append(first, len(at)))


def _phrases(lang: str, codes: bytes, linked: bytes, vocabulary: bytes, reached: np.ndarray, step: int, shards: int):
    """The phrases of one encoded row that are counted in this step, with their counts."""
    codes = np.frombuffer(codes, np.int32)
    n = len(codes)
    linked = np.unpackbits(np.frombuffer(linked, np.uint8), count=n).view(bool)
    names = pc.split_pattern(pa.array([vocabulary.decode()], pa.large_string()), " ").flatten()
    word, _ = word_hashes(names)
    with np.errstate(over="ignore"):
        seed = hashed([lang.encode()], 1)[0]
        full = mixed(seed + word * _FACTORS[0])

    def rows(first: np.ndarray, words: int, since, slot: np.ndarray, count: np.ndarray) -> pa.RecordBatch:
        taken = names.take(pa.array(codes[(first[:, None] + np.arange(words)).ravel()]))
        places = pa.array(np.arange(len(first) + 1) * words)
        phrase = pc.binary_join(pa.LargeListArray.from_arrays(places, taken), pa.scalar(" ", pa.large_string()))
        return pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(first)), phrase.cast(pa.string()), pa.array(np.full(len(first), words, np.int32)),
             pa.array(np.broadcast_to(since, len(first)).astype(np.int32)), pa.array(slot), pa.array(count)],
            [c.split()[0] for c in _COUNTS.split(", ")])

    slot = (full & np.uint64(len(reached) - 1)).astype(np.int64)
    if step < shards:
        _, first, count = np.unique(codes, return_index=True, return_counts=True)
        yield rows(first, 1, 0, slot[codes[first]], count)
        yield rows(np.zeros(1, np.int64), 0, 0, np.zeros(1, np.int64), np.array([n]))  # the number of all words
    known = np.full(n + 1, _NEVER, np.int16)  # after which step the phrase that starts here counts as frequent
    known[:-1] = reached[slot][codes]
    at = np.flatnonzero(known[:-1] < _NEVER)
    total = seed + (word * _FACTORS[0])[codes[at]]
    for words in range(2, LONGEST + 1):
        since = np.maximum(known[at], known[at + 1])  # of the two phrases one word shorter
        more = linked[np.minimum(at + words - 2, n - 1)] & (since < _NEVER)
        at, since, total = at[more], since[more] + 1, total[more]
        total = total + word[codes[at + words - 1]] * _FACTORS[words - 1]
        full = mixed(total)
        slot = (full & np.uint64(len(reached) - 1)).astype(np.int64)
        counted = np.flatnonzero(step < since + shards)
        if len(counted):
            first, count = _grouped(codes, at[counted], words, full[counted])
            first = counted[first]
            yield rows(at[first], words, since[first], slot[first], count)
        known[:] = _NEVER
        # Never before the phrases it is made of: only from then on could it be seen.
        known[at] = np.maximum(reached[slot], since - 1)
        frequent = known[at] < _NEVER
        at, total = at[frequent], total[frequent]


def frequent_phrases(spark: SparkSession, docs: DataFrame, threshold: int = 30, shards: int = 4, slots: int = 1 << 25) -> DataFrame:
    """Counts of all phrases of 1 to 4 words that occur at least ``threshold`` times within a language.

    ``docs`` has text and lang; a null lang is ``und``, a null or empty text has
    no words. A to Z are lower-cased. Words end at spaces and tabs; phrases don't
    cross a full stop, comma, semicolon, colon, exclamation or question mark or
    line end. Returns lang, phrase, words (its length) and count; an empty phrase
    of 0 words has the number of all words of the language.

    ``shards`` is the number of parts scanned in turn (at most 60); ``slots``, a
    power of two, is the size in bytes of the table that each scan gets.
    """
    def encode(batches):
        place = TaskContext.get().partitionId()
        for batch in batches:
            for part in chunks(batch, size=_CHUNK_BYTES):
                for row in _encoded(part):
                    yield pa.RecordBatch.from_pylist([dict(zip(_WORDS, (*row, place % shards)))], _ENCODED)
                    place += 1

    folder = work_dir(spark, "phrases")
    (docs.select("text", F.coalesce(F.col("lang").cast("string"), F.lit(UNDETERMINED)).alias("lang")).where("text <> ''")
     .mapInArrow(encode, f"{_ROW}, shard int").write.partitionBy("shard").parquet(f"{folder}/shards"))
    corpus = spark.read.schema(f"{_ROW}, shard int").parquet(f"{folder}/shards")
    counts_schema = f"{_COUNTS}, complete boolean"
    reached = np.full(slots, _NEVER, np.uint8)
    step, latest = 0, 0
    while step < shards or step <= latest + shards:
        table = spark.sparkContext.broadcast(reached)

        def scan(batches, step=step, table=table):
            for batch in batches:
                for row in zip(*(batch.column(c) for c in _WORDS[:4])):
                    yield from _phrases(*(v.as_py() for v in row), table.value, step, shards)

        counts = corpus.where(F.col("shard") == step % shards).select(*_WORDS[:4]).mapInArrow(scan, _COUNTS)
        if step:
            before = spark.read.schema(counts_schema).parquet(f"{folder}/{step - 1}").where("not complete").drop("complete")
            counts = counts.unionByName(before)
        (counts.groupBy("lang", "phrase").agg(F.min("words").alias("words"), F.min("start").alias("start"), F.min("slot").alias("slot"),
                                              F.sum("count").alias("count"))
         .withColumn("complete", F.col("start") + shards - 1 <= step)
         .where(~F.col("complete") | (F.col("count") >= threshold) | (F.col("words") == 0))
         .write.partitionBy("complete").parquet(f"{folder}/{step}"))
        if step:
            remove(spark, f"{folder}/{step - 1}/complete=false")
        now = (spark.read.schema(counts_schema).parquet(f"{folder}/{step}").where((F.col("count") >= threshold) & F.col("words").between(1, LONGEST - 1))
               .groupBy(F.expr("bitmap_bucket_number(slot + 1)").alias("block"))
               .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(slot + 1))").alias("bits")).toArrow())
        for block, bits in zip(now.column("block").to_pylist(), now.column("bits").to_pylist()):
            part = np.flatnonzero(np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little")) + (block - 1) * 8 * len(bits)
            part = part[reached[part] == _NEVER]
            reached[part] = step
            latest = step if len(part) else latest
        table.destroy()
        spark.sparkContext._jvm.System.gc()  # Spark deletes a step's shuffle files once nothing refers to them
        step += 1
    remove(spark, f"{folder}/shards")
    done = None
    for k in range(step):
        part = spark.read.schema(counts_schema).parquet(f"{folder}/{k}").where("complete")
        done = part if done is None else done.union(part)
    return done.select("lang", "phrase", "words", "count")


def collocations(spark: SparkSession, docs: DataFrame, threshold: int = 30, most: int = 2000, shards: int = 4,
                 slots: int = 1 << 25) -> DataFrame:
    """The ``most`` best phrases of 2 to 4 words of each language of ``docs`` (text, lang), by how well they hold together.

    A phrase that occurs ``a`` times and is cut in two parts that occur ``l`` and
    ``r`` times scores 2,000,000 * a / (l + r), rounded down; its weakest cut
    counts, of equal ones the first. A phrase is left out if a longer frequent one
    that contains it has at least 80 % of its occurrences. Returns lang, rank,
    phrase, a, l, r, n (all words of the language) and score; ties go to the more
    frequent phrase, then to the smaller text. An empty table has no phrases.
    """
    folder = work_dir(spark, "collocations")
    frequent_phrases(spark, docs, threshold, shards, slots).write.parquet(folder)
    counts = spark.read.parquet(folder)
    frequent = counts.where("words > 0")
    inner = (frequent.where("words > 2")
             .select("lang", "count", F.split("phrase", " ").alias("w"), F.explode(F.expr("sequence(2, words - 1)")).alias("size"))
             .select("lang", "count", F.explode(F.expr("transform(sequence(1, size(w) - size + 1), i -> array_join(slice(w, i, size), ' '))")).alias("phrase"))
             .groupBy("lang", "phrase").agg(F.max("count").alias("longer")))
    own = (frequent.where("words > 1").withColumnRenamed("count", "a").join(inner, ["lang", "phrase"], "left")
           .where("longer is null or 100 * cast(longer as decimal(20, 0)) < 80 * cast(a as decimal(20, 0))"))
    cuts = own.select("lang", "phrase", "a", "words", F.explode(F.expr("sequence(1, words - 1)")).alias("cut")).select(
        "lang", "phrase", "a", "cut", F.expr("substring_index(phrase, ' ', cut)").alias("head"),
        F.expr("substring_index(phrase, ' ', cut - words)").alias("rest"))
    for part, count in (("head", "l"), ("rest", "r")):
        cuts = cuts.join(frequent.select("lang", F.col("phrase").alias(part), F.col("count").alias(count)), ["lang", part])
    score = F.expr("(2000000 * cast(a as decimal(20, 0))) div (cast(l as decimal(20, 0)) + cast(r as decimal(20, 0)))")
    scored = (cuts.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r", "a")).alias("weakest"))
              .select("lang", "phrase", "weakest.*"))
    best = [F.desc("score"), F.desc("a"), "phrase"]
    # One language may hold most phrases, so the best of many parts are found first.
    some = F.pmod(F.xxhash64("phrase"), F.lit(int(spark.conf.get("spark.sql.shuffle.partitions"))))
    for part in (["lang", some], ["lang"]):
        scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy(*part).orderBy(*best))).where(F.col("rank") <= most)
    total = counts.where("words = 0").select("lang", F.col("count").alias("n"))
    return scored.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
