"""Corpus pipeline: raw documents to SentencePiece ids, in five stages.

Each stage reads the Parquet table that the one before it wrote. All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.llm.decontamination import without_passages
from tapline.llm.line_dedup import drop_repeated_lines
from tapline.llm.ngram_join import near_duplicates
from tapline.llm.pieces import encode_pieces, model_path
from tapline.llm.quality_rules import drop_low_quality
from tapline.sources.sinks import shared_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without lines of earlier documents; documents of which no word is left go."""
    return (drop_repeated_lines(docs).where("NOT coalesce(emptied, false)")
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns))


def near_duplicates_out(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id.

    Rows with the same id are one document, of which the smallest row stays. Rows without an id can't be compared and
    all stay.
    """
    first = near_duplicates(docs).where("doc_id = component_id").select("doc_id").distinct()
    kept = (docs.join(first, "doc_id", "left_semi").groupBy("doc_id")
            .agg(F.min(F.struct(*docs.columns)).alias("row")).select("row.*"))
    return kept.unionByName(docs.where("doc_id IS NULL"))


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def sentencepiece_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining documents as piece ids."""
    return encode_pieces(docs, model_path())


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("ngram_jaccard_join", near_duplicates_out),
    ("benchmark_decontamination", benchmark_decontamination),
    ("sentencepiece_encoding", sentencepiece_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each stage's table is kept under the shared folder of this run."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
