"""Document quality by hierarchical empirical Bayes.

A text's own evidence comes from its most telling feature, weighed with
labelled documents. How much a document is trusted beyond that depends on
where it comes from: the share of bad documents at each site, and at each path
of a site, is estimated from the evidence of all documents, and sparse sites
are drawn towards the share of all sites, sparse paths towards their site.
"""

from __future__ import annotations

import math
import operator
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.bounds import broadcast_if_small
from tidemark.sources.workspace import ensure_checkpoint_dir

#: Labelled documents used for fitting, about; chosen by a hash of their ids.
FIT_ROWS = 20_000
#: Features kept, those that speak loudest against a document first.
MAX_FEATURES = 50_000
#: Documents' worth of base rate that each feature starts with.
FEATURE_PRIOR = 20.0
MAX_BROADCAST_SITES = 1_000_000
WORD = re.compile(r"[^\W_]+")
#: Words among which variety is measured, as it falls with a text's length.
STRETCH = 200
#: Characters that prose hardly uses.
NOISE = "#$%&*<=>^`{|}~"


def variety(words: Sequence[str]) -> float:
    """The least share of distinct words in any of the text's stretches of ``STRETCH`` words, the last one reaching back."""
    last = max(0, len(words) - STRETCH)
    return min(len(set(part)) / len(part) for part in (words[i : i + STRETCH] for i in [*range(0, last, STRETCH), last]))


def features(text: str) -> set[str]:
    """Words, their beginnings, and marked classes for symbols and repetition."""
    words = WORD.findall(text.lower())
    distinct = set(words)
    found = distinct | {f"{w[:5]}*" for w in distinct if len(w) >= 5}
    if words:
        symbols = sum(map(text.count, NOISE))
        repeats = sum(map(operator.eq, words, words[1:]))
        found.add(f"#symbols {min(20, 20 * symbols // len(text))}")
        found.add(f"#repeats {min(10, math.ceil(20 * repeats / len(words)))}")
        found.add(f"#bars {min(5, math.ceil(20 * text.count('|') / len(words)))}")
        found.add(f"#variety {int(10 * variety(words))}")
    return found


@dataclass(frozen=True)
class Evidence:
    """Feature weights, and log likelihood ratios (bad to good) by strongest weight."""

    weights: dict[str, float]
    edges: np.ndarray
    ratios: np.ndarray

    @cached_property
    def names(self) -> frozenset[str]:
        return frozenset(self.weights)

    def strongest(self, text: str | None) -> float:
        return max(map(self.weights.__getitem__, features(text or "") & self.names), default=0.0)

    def ratio(self, strongest: np.ndarray) -> np.ndarray:
        return self.ratios[np.searchsorted(self.edges, strongest, side="right")]


def fit_evidence(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> Evidence:
    """Learn from labelled documents; ``labels`` has ``doc_id`` and ``bad`` (boolean).

    About ``fit_rows`` labels are used, one half to weigh features and the
    other to calibrate them. Without labels there is no evidence either way.
    """
    usable = labels.filter("doc_id is not null and bad is not null").groupBy("doc_id").agg(F.max("bad").alias("bad"))
    share = min(1.0, fit_rows / max(1, usable.count()))
    part = F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(1_000_000))
    chosen = usable.filter(part < int(share * 1_000_000)).withColumn("weigh", F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0)
    texts = docs.select("doc_id", "text").join(broadcast_if_small(chosen, 2 * fit_rows + 1000), "doc_id").select("text", "bad", "weigh")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            by_class = {True: Counter(), False: Counter()}
            for text, bad in zip(batch["text"], batch["bad"], strict=True):
                by_class[bool(bad)].update(features(text or ""))
                by_class[bool(bad)]["#all"] += 1
            rows = [(f, by_class[True][f], by_class[False][f]) for f in by_class[True] | by_class[False]]
            yield pd.DataFrame(rows, columns=["feature", "bad", "good"])

    counts = (
        texts.filter("weigh").select("text", "bad").mapInPandas(count, "feature string, bad long, good long")
        .groupBy("feature").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
        .filter("bad + good >= 5")
    )
    total = counts.filter("feature = '#all'").first()
    if total is None or not total["bad"] or not total["good"]:
        return Evidence({}, np.array([]), np.array([0.0]))
    rate = total["bad"] / (total["bad"] + total["good"])
    weight = F.log((F.col("bad") + FEATURE_PRIOR * rate) / (F.col("good") + FEATURE_PRIOR * (1 - rate))) - math.log(rate / (1 - rate))
    loud = counts.select("feature", weight.alias("w")).filter("w > 0.5").orderBy(F.desc("w"), "feature").limit(MAX_FEATURES)
    found = Evidence({r["feature"]: r["w"] for r in loud.collect()}, np.array([]), np.array([0.0]))

    def strongest(texts: pd.Series) -> pd.Series:
        return texts.map(found.strongest).astype(float)

    step = 0.25
    seen = (
        texts.filter("not weigh")
        .select((F.floor(F.pandas_udf(strongest, "double")("text") / step)).cast("int").alias("bin"), "bad")
        .groupBy("bin").agg(F.sum(F.col("bad").cast("long")).alias("bad"), F.count_if(~F.col("bad")).alias("good"))
        .orderBy("bin").collect()
    )
    if not seen:
        return found
    bad, good = np.array([r["bad"] for r in seen], float), np.array([r["good"] for r in seen], float)
    bad_rate, good_rate = (bad + rate) / (bad.sum() + 1), (good + 1 - rate) / (good.sum() + 1)
    # A stronger feature never speaks less against a document.
    ratios = np.maximum.accumulate(np.log(bad_rate / good_rate))
    return Evidence(found.weights, np.array([r["bin"] * step for r in seen[1:]], float), ratios)


def evidence_column(evidence: Evidence, text: Column) -> Column:
    """Log likelihood ratio, bad to good, of a text; NULL counts as empty."""

    def ratio(texts: pd.Series) -> pd.Series:
        return pd.Series(evidence.ratio(np.array([evidence.strongest(t) for t in texts], float)))

    return F.pandas_udf(ratio, "double")(text)


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def site_shares(scored: DataFrame, levels: Sequence[str], rate: float) -> DataFrame:
    """Estimated share of bad documents for each combination of ``levels``.

    ``scored`` has the columns of ``levels``, outer level first, and
    ``evidence``. Each level's share is its documents' mean posterior, drawn
    towards the level above by as many documents as the spread between outer
    groups calls for. NULL is a group like any other.
    """
    chance = 1 / (1 + F.exp(-(F.lit(math.log(rate / (1 - rate))) + F.col("evidence"))))
    sums = scored.groupBy(*levels).agg(F.count(F.lit(1)).alias("n"), F.sum(chance).alias("bad")).checkpoint()
    outer = sums.groupBy(levels[0]).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    spread = outer.agg(
        (F.sum("bad") / F.sum("n")).alias("mean"),
        (F.sum(F.col("bad") * F.col("bad") / F.col("n")) / F.sum("n")).alias("square"),
        (F.count(F.lit(1)) / F.sum("n")).alias("noise"),
    ).first()
    mean = min(max(spread["mean"] or rate, 1e-4), 1 - 1e-4)
    # Variance between sites beyond what sampling alone gives.
    between = max((spread["square"] or 0) - mean**2 - mean * (1 - mean) * (spread["noise"] or 0), 1e-6)
    strength = min(max(mean * (1 - mean) / between - 1, 1.0), 10_000.0)
    result = sums.withColumn("share", F.lit(mean))
    for depth in range(1, len(levels) + 1):
        keys = list(levels[:depth])
        above = result.groupBy(*keys).agg(F.sum("n").alias("__n"), F.sum("bad").alias("__bad"), F.first("share").alias("__above"))
        above = above.select(
            *[F.col(k).alias(f"__{k}") for k in keys], ((F.col("__bad") + strength * F.col("__above")) / (F.col("__n") + strength)).alias("__share")
        )
        same = [result[k].eqNullSafe(above[f"__{k}"]) for k in keys]
        result = result.join(above, same).select(*levels, "n", "bad", F.col("__share").alias("share"))
    return result.select(*levels, "share")


def judge(docs: DataFrame, labels: DataFrame, levels: Sequence[str] = ("source", "lang"), reject_from: float = 0.5) -> DataFrame:
    """``docs`` with ``__evidence``, ``__site_share``, ``__bad`` (probability) and ``__rejected``.

    Every row is judged, repeated ones alike. A NULL or wordless text speaks
    neither way and is judged by its site. Other columns pass through.
    """
    evidence = fit_evidence(docs, labels)
    rate = labels.agg(F.avg(F.col("bad").cast("double"))).first()[0]
    rate = min(max(rate if rate is not None else 0.5, 0.01), 0.99)
    ensure_checkpoint_dir(docs.sparkSession)
    scored = docs.select(*levels, evidence_column(evidence, F.col("text")).alias("evidence"))
    shares = site_shares(scored, levels, rate).select(*[F.col(k).alias(f"__{k}") for k in levels], F.col("share").alias("__site_share"))
    shares = broadcast_if_small(shares.checkpoint(), MAX_BROADCAST_SITES)
    same = [docs[k].eqNullSafe(shares[f"__{k}"]) for k in levels]
    known = docs.join(shares, same, "left").drop(*[f"__{k}" for k in levels])
    known = known.withColumn("__evidence", evidence_column(evidence, F.col("text")))
    bad = 1 / (1 + F.exp(-(_logit(F.col("__site_share")) + F.col("__evidence"))))
    return known.withColumn("__bad", bad).withColumn("__rejected", F.col("__bad") >= reject_from)


def keep_good(docs: DataFrame, labels: DataFrame, levels: Sequence[str] = ("source", "lang"), reject_from: float = 0.5) -> DataFrame:
    """``docs`` without the rows that ``judge`` rejects, columns unchanged."""
    return judge(docs, labels, levels, reject_from).filter(~F.col("__rejected")).select(*docs.columns)
