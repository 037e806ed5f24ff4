"""Each operator applied to its whole table: ``(spark, base_dir)`` to a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import clustering, decontamination, divergence, incidence, near_duplicates, page_text, quality, repeated_passages, sampled_pieces, suffix_merge, token_files, topk, warc
from tidemark.sources.workspace import new_run_dir


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: words, words hit by benchmark 13-grams, and whether it is contaminated."""
    found = decontamination.contamination(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))
    ids = F.array_sort(F.transform("items", lambda x: x.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pages written as WARC archives with each payload once, read back with revisits resolved."""
    folder = new_run_dir(spark, "archives")
    warc.write_archives(_table(spark, base_dir, "pages"), folder)
    return warc.read_archives(spark, folder)


def tokenizer_file(name: str) -> bytes:
    """The content of a file in the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def token_file_contents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents encoded into wavelet-matrix files, then located and summed from the files."""
    folder = new_run_dir(spark, "tokens")
    token_files.write_token_files(_table(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json").decode(), folder)
    return token_files.read_token_files(spark, folder)


def bad_labels(labels: DataFrame) -> DataFrame:
    """Labels of documents to reject: low quality or toxic."""
    return labels.select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its own evidence, its site's share of bad documents, and the verdict."""
    judged = quality.judge(_table(spark, base_dir, "documents"), bad_labels(_table(spark, base_dir, "labels")))
    return judged.select(
        "doc_id",
        F.col("__evidence").alias("evidence"),
        F.col("__site_share").alias("site_share"),
        F.col("__bad").alias("bad_probability"),
        F.col("__rejected").alias("rejected"),
    )


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, by integer inner product."""
    return topk.nearest(_table(spark, base_dir, "embeddings"), folder=new_run_dir(spark, "vectors"))


def sampled_segmentations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents as sampled piece ids, and whether decoding gives each text back."""
    return sampled_pieces.encode_documents(_table(spark, base_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def article_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article text of every page, found by its site's template."""
    return page_text.extract_text(_table(spark, base_dir, "pages"))


def repeated_passage_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: words, words removed as repeated passages, and a digest of the rest."""
    folder = new_run_dir(spark, "passages")
    return repeated_passages.remove_repeated_passages(_table(spark, base_dir, "documents"), folder, digest=True).withColumnRenamed("kept", "kept_sha256")


def earlier_text_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: bytes, bytes removed because an earlier document has them, and a digest of the rest."""
    folder = new_run_dir(spark, "suffixes")
    return suffix_merge.remove_earlier_text(_table(spark, base_dir, "documents"), folder, digest=True).drop("others").withColumnRenamed("kept", "kept_sha256")


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its group of near duplicates by word pairs, and whether it stands for the group."""
    return near_duplicates.near_duplicates(_table(spark, base_dir, "documents"), new_run_dir(spark, "near"), size=2)


def clustered_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each vector's cluster after five rounds over forty centroids."""
    return clustering.cluster_vectors(_table(spark, base_dir, "embeddings"), new_run_dir(spark, "clusters"))


def nearly_equal_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its group of documents that share nine tenths of their word triples."""
    return incidence.similar_sets(_table(spark, base_dir, "documents"), new_run_dir(spark, "incidence"))


def source_vocabularies(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each source's vocabulary lies from the others of its language, and its own terms."""
    return divergence.source_divergence(_table(spark, base_dir, "documents"), new_run_dir(spark, "divergence"))
