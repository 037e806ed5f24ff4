"""From raw documents to sampled training ids, in five stages.

Each stage works on what the one before has kept, written as Parquet and read
again, so a lost executor never sets the pipeline back by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontamination, near_duplicates, quality, sampled_pieces, suffix_merge
from tidemark.llm.queries import bad_labels, tokenizer_file
from tidemark.sources.workspace import new_run_dir


def reject_bad(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop low-quality and toxic documents."""
    return quality.keep_good(docs, bad_labels(spark.read.parquet(f"{base_dir}/labels.parquet")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    found = near_duplicates.near_duplicates(docs, new_run_dir(spark, "near"))
    return docs.join(found.filter(~F.col("kept")).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def cut_earlier_text(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut passages that an earlier document already has."""
    cut = suffix_merge.without_earlier_text(docs, new_run_dir(spark, "suffixes"))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontamination.remove_documents(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Sampled piece ids of every remaining document."""
    return sampled_pieces.encode_documents(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", reject_bad),
    ("near duplicates", drop_near_duplicates),
    ("suffix-array dedup", cut_earlier_text),
    ("benchmark decontamination", drop_contaminated),
    ("piece encoding", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over ``documents``; the last one's result."""
    docs, folder = spark.read.parquet(f"{base_dir}/documents.parquet"), new_run_dir(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
