"""The package's operators applied to a folder of corpus tables."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from msglake.llm import collocations, decontaminate, langid, licences, linededup, metricjoin, ngramjoin, packing, quality, tokenfile, warc
from msglake.llm.tokens import default_tokenizer


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _vocabulary() -> str:
    return Path(default_tokenizer()).read_text(encoding="utf-8")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to web archives and read back: payload size and digest, record type, and what it repeats."""
    return warc.round_trip(spark, _table(spark, tables_dir, "pages"))


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded into token files and read back: its place, length and checksum."""
    return tokenfile.round_trip(spark, _table(spark, tables_dir, "documents"), _vocabulary())


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token pieces with their places in training sequences of 2048 ids."""
    return packing.pack_documents(spark, _table(spark, tables_dir, "documents"), _vocabulary())


def ngram_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word runs have a Jaccard similarity of at least 0.85."""
    return ngramjoin.similar_groups(spark, _table(spark, tables_dir, "documents"), width=4, num=85, den=100)


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line of the corpus, and how many it lost."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return linededup.without_repeated_lines(spark, docs)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark question, word for word or with other numbers, names or units."""
    return decontaminate.leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine similarity of at least 0.95."""
    return metricjoin.similar_vectors(spark, _table(spark, tables_dir, "embeddings"))


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that state a licence, with the notice's line and how closely it fits."""
    return licences.scan(_table(spark, tables_dir, "documents"), licences.notices(spark))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a network that learns from three in four of the labelled ones."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    network = langid.train(docs.where(~langid.held_out()))
    return langid.predict(docs, network).select("doc_id", langid.held_out().alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score of every document, by trees that learn from two in three of the labelled ones."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    trees = quality.train(docs, _table(spark, tables_dir, "labels").where(~quality.held_out()))
    return quality.predict(docs, trees).select("doc_id", quality.held_out().alias("held_out"), "score", "predicted")


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's 2,000 phrases of two to four words that hold together best."""
    return collocations.collocations(spark, _table(spark, tables_dir, "documents").select("text", "lang"))
