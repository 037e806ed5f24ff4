"""A visit that holds most of the records is split over tasks, with the same results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidemark.plans import current as cur
from tidemark.sources.schemas import INPUT_SCHEMAS

LOW_THRESHOLDS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
}


@pytest.fixture
def low_thresholds(spark):
    before = {k: spark.conf.get(k, None) for k in LOW_THRESHOLDS}
    for key, value in LOW_THRESHOLDS.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _rows(spark, table: str, n: int, **values):
    """``n`` rows of an input table, NULL but for the given columns."""
    schema = INPUT_SCHEMAS[table]
    return spark.range(0, n, 1, 8).select(
        *[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def test_busy_visit_is_split(spark, tmp_path, low_thresholds):
    number = F.col("id")
    visits = _rows(spark, "mooring", 200, objectid=number, globalid=F.concat(F.lit("v"), number), site=F.lit("A"))
    busy = F.when(number % 10 == 0, number % 200).otherwise(7)
    records = _rows(spark, "utr", 40_000, objectid=number, globalid=F.sha2(number.cast("string"), 256), parentglobalid=F.concat(F.lit("v"), busy))
    visits.write.parquet(str(tmp_path / "mooring.parquet"))
    records.unionByName(records.filter("objectid < 100")).write.parquet(str(tmp_path / "utr.parquet"))
    joined = cur.load_joined(spark, str(tmp_path), "utr", columns=["globalid", "site"])
    assert len(joined.collect()) == 40_000
    assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
