"""Groups documents whose sets of word n-grams are similar.

Exact: rare-first prefix filtering finds candidates, each is verified once, and
groups are the connected components of the links. Groups of copies are never
expanded into pairs. Every document is first compared with the earliest one
that shares a rare n-gram; after that only candidates between documents that
are not yet in one group are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msglake.config import work_dir
from msglake.llm.components import component_ids
from msglake.llm.prefixjoin import grouped, id_slot, marked_ids, overlap_reaches, possible, prefixes, ranked, token_rarity
from msglake.llm.words import chunks, distinct_by_row, mixed, windows, word_hashes


def _shingles(width: int):
    def tokens(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return windows(*word_hashes(part.column("text")), width)

    return tokens


def _described(docs: DataFrame, tokens) -> DataFrame:
    """doc_id, n_shingles and a 128-bit signature of each document's set."""

    def describe(batches):
        for batch in batches:
            for part in chunks(batch):
                values, starts = distinct_by_row(*tokens(part))
                sums = [np.concatenate([[0], np.cumsum(v, dtype=np.uint64)]) for v in (mixed(values), mixed(~values))]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(starts)),
                     *(pa.array((s[starts[1:]] - s[starts[:-1]]).view(np.int64)) for s in sums)],
                    ["doc_id", "n_shingles", "sig_a", "sig_b"])

    return docs.mapInArrow(describe, "doc_id long, n_shingles long, sig_a long, sig_b long")


def _prefix_rows(docs: DataFrame, tokens, rarity: np.ndarray, num: int, den: int) -> DataFrame:
    def cut(batches):
        for batch in batches:
            for part in chunks(batch):
                keys, starts = ranked(*tokens(part), rarity)
                size = np.diff(starts)
                item, position = prefixes(size, num, den)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[starts[item] + position].view(np.int64)),
                     part.column("doc_id").take(pa.array(item)), pa.array(size[item], pa.int32()),
                     pa.array(position, pa.int32())], ["token", "doc_id", "size", "pos"])

    return docs.mapInArrow(cut, "token long, doc_id long, size int, pos int")


def _verified(docs: DataFrame, pairs: DataFrame, tokens, num: int, den: int) -> DataFrame:
    """Those of the pairs (a, b) whose documents are similar, compared by their whole sets."""

    wanted = marked_ids(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")))

    def sets(batches):
        for batch in batches:
            slot = batch.column("slot").to_numpy()
            for part in chunks(batch.filter(pa.array((wanted[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1))):
                values, starts = distinct_by_row(*tokens(part))
                laid = pa.Array.from_buffers(pa.large_binary(), part.num_rows,
                                             [None, pa.py_buffer(starts * 8), pa.py_buffer(values)])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), laid.cast(pa.binary())], ["id", "hashes"])

    def compare(batches):
        for batch in batches:
            same = [overlap_reaches(np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64), num, den)
                    for x, y in zip(batch.column("ha"), batch.column("hb"))]
            yield batch.select(["a", "b"]).filter(pa.array(same, pa.bool_()))

    found = docs.where("doc_id is not null").withColumn("slot", id_slot()).mapInArrow(sets, "id long, hashes binary")
    # The side with more different ids first: the set of a group's first document then stays where it is.
    return (pairs.join(found.withColumnsRenamed({"id": "b", "hashes": "hb"}), "b")
            .join(found.withColumnsRenamed({"id": "a", "hashes": "ha"}), "a")
            .select("a", "b", "ha", "hb").mapInArrow(compare, "a long, b long"))


def similar_groups(spark: SparkSession, docs: DataFrame, width: int = 5, num: int = 4, den: int = 5) -> DataFrame:
    """doc_id, n_shingles and component_id of every document of ``docs`` (doc_id, text).

    A document's set holds its distinct runs of ``width`` words, or all its
    words as one run if it has fewer. Words are stretches without white space,
    A to Z lower-cased. Documents are linked if the Jaccard similarity of their
    sets is at least ``num / den``; component_id is the smallest doc_id
    reachable by links. Documents without words, null texts included, are
    linked with nothing. Rows that repeat a doc_id count as one document, with
    the first set in order of their signatures.
    """
    folder = work_dir(spark, "ngrams")

    def saved(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    tokens = _shingles(width)
    described = saved(_described(docs, tokens), "described")
    copies = (described.where("n_shingles > 0").groupBy("sig_a", "sig_b").agg(F.min("doc_id").alias("a")))
    copies = saved(described.where("n_shingles > 0").join(copies, ["sig_a", "sig_b"])
                   .select("a", F.col("doc_id").alias("b")), "copies")

    rarity = token_rarity(docs, tokens)
    shared = saved(grouped(_prefix_rows(docs, tokens, rarity, num, den), ["doc_id"], ["size", "pos"]), "shared")
    stars = (shared.where(possible("size", "pos", "first_size", "first_pos", num, den))
             .select(F.col("first_doc_id").alias("a"), F.col("doc_id").alias("b")).where("a <> b").distinct())

    def between_copies(pairs: DataFrame) -> DataFrame:
        """Pairs between the first of each set of copies."""
        one = copies.withColumnsRenamed({"a": "to_a", "b": "a"})
        other = copies.withColumnsRenamed({"a": "to_b", "b": "b"})
        return (pairs.join(one, "a").join(other, "b").where("to_a <> to_b")
                .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct())

    tried = saved(between_copies(stars), "tried")
    links = saved(_verified(docs, tried, tokens, num, den), "links").union(copies.where("a <> b"))
    label = saved(component_ids(spark, links), "label").withColumnsRenamed({"id": "doc_id", "component_id": "label"})

    # What is left: candidates between groups. A token whose documents are all in one group has none.
    firsts = shared.groupBy("token").agg(F.first(F.struct(
        F.col("first_doc_id").alias("doc_id"), F.col("first_size").alias("size"), F.col("first_pos").alias("pos"))).alias("f"))
    members = (shared.select("token", "doc_id", "size", "pos").union(firsts.select("token", "f.*"))
               .join(copies.select(F.col("b").alias("doc_id"), F.col("a").alias("own")), "doc_id")
               .where("doc_id = own").drop("own")
               .join(label, "doc_id", "left").withColumn("label", F.coalesce("label", "doc_id")))
    mixed_tokens = members.groupBy("token").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low <> high")
    members = saved(members.join(mixed_tokens.select("token", "low"), "token"), "members")
    rest = (members.where("label <> low").alias("x").join(members.alias("y"), "token")
            .where("x.label <> y.label and (y.label = y.low or x.doc_id < y.doc_id)")
            .where(possible("x.size", "x.pos", "y.size", "y.pos", num, den))
            .select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct()
            .join(tried, ["a", "b"], "left_anti"))
    more = saved(_verified(docs, saved(rest, "rest"), tokens, num, den), "more")
    final = component_ids(spark, links.union(more)) if more.take(1) else label.select(
        F.col("doc_id").alias("id"), F.col("label").alias("component_id"))
    return (described.select("doc_id", "n_shingles").join(final.withColumnRenamed("id", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
