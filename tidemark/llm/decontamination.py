"""Benchmark decontamination with word n-grams, in DataFrame expressions only.

The distinct n-grams of the benchmark form a small table that is broadcast as
a hash table. Documents are cut into words once; each word window is hashed,
looked up and, on a hit, compared word by word. Only hits and one row per
document are shuffled, so copies or long documents cost no more than their
own words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.bounds import broadcast_if_small

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: What stands between words: all of ASCII but digits and lower-case letters.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: A benchmark with more distinct n-grams than this is joined by a shuffle.
MAX_BROADCAST_NGRAMS = 2_000_000


def normalised_words(text: Column) -> Column:
    """The words of a text with A-Z lower-cased; NULL has none."""
    return F.coalesce(
        F.array_remove(F.split(F.translate(text, UPPER, LOWER), GAP), ""),
        F.array().cast("array<string>"),
    )


def _window_codes(length: int, size: Column) -> Column:
    """``start * 64 + length`` for each window of ``length`` words."""
    return F.when(
        size >= length, F.sequence(F.lit(length).cast("long"), (size - length) * 64 + length, F.lit(64).cast("long"))
    ).otherwise(F.array().cast("array<bigint>"))


def benchmark_ngrams(benchmark: DataFrame, n: int = 13) -> DataFrame:
    """Distinct n-grams of the items: ``ngram``, ``length`` and the ``items`` holding each.

    An item with fewer than ``n`` words counts as one n-gram of its own
    length; an item without words has none. Rows without an ``item_id`` still
    give n-grams, but no id.
    """
    if not 0 < n < 64:
        raise ValueError("n must lie between 1 and 63")
    words = benchmark.select("item_id", normalised_words(F.col("text")).alias("words"))
    size = F.size("words")
    starts = F.sequence(F.lit(1), F.greatest(size - n, F.lit(0)) + 1)
    return (
        words.filter(size > 0)
        .select("item_id", "words", F.explode_outer(starts).alias("start"))
        .select("item_id", F.slice("words", F.col("start"), n).alias("ngram"))
        .groupBy("ngram")
        .agg(F.collect_set("item_id").alias("items"))
        .withColumn("length", F.size("ngram"))
    )


def contamination(docs: DataFrame, benchmark: DataFrame, n: int = 13, one_in: int = 20) -> DataFrame:
    """How much of each document stands in the benchmark.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. One row
    per input row, repeated rows and NULL ids included:

    * ``text_hash``: the key that ``text_key`` gives the text;
    * ``n_words``; ``n_hit``: words inside an occurrence of a benchmark n-gram;
    * ``spans``: the hit n-grams as ``(start, length)`` in words, sorted;
    * ``items``: sorted ids of the benchmark items with an occurring n-gram;
    * ``contaminated``: at least one word in ``one_in`` is hit.

    A NULL or wordless text has no hits. An empty benchmark hits nothing.
    """
    ngrams = benchmark_ngrams(benchmark, n).select(
        F.xxhash64("ngram").alias("ngram_hash"), "ngram", "items", "length"
    )
    lengths = sorted(r["length"] for r in ngrams.select("length").distinct().collect())  # n values at most
    lookup = broadcast_if_small(ngrams.drop("length"), MAX_BROADCAST_NGRAMS)

    size = F.size("words").cast("long")
    # Code 0 gives every document a row of its own beside its windows.
    codes = F.concat(F.array(F.lit(0).cast("long")), *[_window_codes(length, size) for length in lengths])
    windows = (
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            text_key(F.col("text")).alias("text_hash"),
            normalised_words(F.col("text")).alias("words"),
        )
        .select("row", "doc_id", "text_hash", "words", F.explode_outer(codes).alias("code"))
        .select(
            "row",
            "doc_id",
            "text_hash",
            F.size("words").cast("long").alias("n_words"),
            F.shiftright("code", 6).cast("int").alias("start"),
            F.col("code").bitwiseAND(63).cast("int").alias("length"),
            F.slice("words", F.shiftright("code", 6).cast("int") + 1, F.col("code").bitwiseAND(63).cast("int")).alias("window"),
        )
        .withColumn("window_hash", F.xxhash64("window"))
    )
    found = windows.join(
        lookup, (F.col("window_hash") == F.col("ngram_hash")) & (F.col("window") == F.col("ngram")), "left"
    ).filter((F.col("length") == 0) | F.col("ngram").isNotNull())
    is_hit = F.col("length") > 0
    grouped = found.groupBy("row").agg(
        F.max(F.struct("doc_id", "text_hash", "n_words")).alias("d"),
        F.array_sort(F.collect_list(F.when(is_hit, F.struct("start", "length")))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.when(is_hit, F.col("items")))))).alias("items"),
    )
    zero = F.lit(0).cast("long")
    covered = F.aggregate(
        "spans",
        F.struct(zero.alias("n"), zero.alias("end")),
        lambda acc, s: F.struct(
            (acc["n"] + F.greatest(zero, s["start"] + s["length"] - F.greatest(acc["end"], s["start"].cast("long")))).alias("n"),
            F.greatest(acc["end"], (s["start"] + s["length"]).cast("long")).alias("end"),
        ),
        lambda acc: acc["n"],
    )
    return grouped.select("d.doc_id", "d.text_hash", "d.n_words", covered.alias("n_hit"), "spans", "items").withColumn(
        "contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words"))
    )


def text_key(text: Column) -> Column:
    """A 128-bit key of a text, NULL for NULL."""
    return F.when(text.isNotNull(), F.unhex(F.md5(text)))


def remove_documents(docs: DataFrame, benchmark: DataFrame, n: int = 13, one_in: int = 20) -> DataFrame:
    """``docs`` without its contaminated rows, all columns kept.

    Rows with a NULL text stay.
    """
    bad = (
        contamination(docs, benchmark, n, one_in)
        .filter("contaminated")
        .select(F.col("text_hash").alias("__bad_text"))
        .distinct()
    )
    return docs.join(bad, text_key(docs["text"]) == bad["__bad_text"], "left_anti")


def remove_spans(docs: DataFrame, benchmark: DataFrame, n: int = 13) -> DataFrame:
    """``doc_id`` and ``text`` with every hit word cut out, and what stands before it.

    A text without hits is returned unchanged, a NULL text as NULL.
    """
    hits = (
        contamination(docs, benchmark, n)
        .filter("n_hit > 0")
        .groupBy("text_hash")
        .agg(F.any_value("spans").alias("spans"))
    )
    texts = docs.select("doc_id", "text", text_key(F.col("text")).alias("text_hash"))
    any_word = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
    pieces = F.regexp_extract_all("text", F.lit(rf"(?s)(?:(?!{any_word}).)*(?:{any_word}+|\z)"), F.lit(0))
    kept = F.filter(
        pieces,
        lambda _, i: ~F.exists("spans", lambda s: (i >= s["start"]) & (i < s["start"] + s["length"])),
    )
    return texts.join(hits, "text_hash", "left").select(
        "doc_id", F.when(F.col("spans").isNull(), F.col("text")).otherwise(F.array_join(kept, "")).alias("text")
    )
