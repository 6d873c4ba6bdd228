"""Turns a folder of raw documents into packed training sequences.

Each stage reads what the one before it kept and is written as Parquet, so a
run can be resumed after any stage. All stages but the last keep the columns of
``documents``.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msglake.config import work_dir
from msglake.llm import decontaminate, langid, linededup, ngramjoin, packing
from msglake.llm.files import saver
from msglake.llm.tokens import default_tokenizer


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with a letter; those without text or letters have no language and go.

    The model learns from the documents' own labels. Which language it finds,
    and how sure it is, rejects nothing: texts in languages it has not learned
    and noise with a few letters stay. The rejected are listed first: they are
    few, so the documents need not be shuffled to leave them out.
    """
    network = langid.train(docs.where(~langid.held_out()))
    unknown = langid.predict(docs, network).where(F.col("lang_pred") == langid.UNDETERMINED)
    rejected = saver(spark, work_dir(spark, "language"))(unknown.select("doc_id"), "rejected")
    return docs.where("doc_id is not null").join(rejected, "doc_id", "left_anti").select(docs.columns)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that repeat an earlier one; those of which nothing is left go."""
    found = linededup.without_repeated_lines(spark, docs)
    return (found.where((F.col("lines_removed") == 0) | F.col("text").rlike(r"(?U)\S"))
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest id."""
    groups = ngramjoin.similar_groups(spark, docs)
    return docs.join(groups.where("component_id <> doc_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark question."""
    held = decontaminate.leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return docs.join(held.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' token pieces and their places in sequences of 2048 ids."""
    return packing.pack_documents(spark, docs, Path(default_tokenizer()).read_text(encoding="utf-8"))


STAGES = [
    ("language", known_language),
    ("lines", unrepeated_lines),
    ("near copies", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder of tables."""
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
