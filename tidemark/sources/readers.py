"""Readers for survey exports and previously published tables.

Each reader applies a declared schema. For self-describing formats (Parquet,
ORC) the file's own schema is checked against the declaration first, so a
column whose type changed upstream fails the run instead of being silently
cast or nulled.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.sources.schemas import INPUT_SCHEMAS

FAMILIES = ("utr", "gtp", "adcp", "ct")


class SchemaMismatch(ValueError):
    """A table's stored schema disagrees with its declared schema."""


def check_schema(actual: StructType, declared: StructType, table: str) -> None:
    """Raise when a declared column is missing or stored with another type."""
    stored = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"{field.name}: missing")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"{field.name}: stored {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))


def read_declared(
    spark: SparkSession,
    path: str,
    schema: StructType,
    fmt: str = "parquet",
    table: str | None = None,
) -> DataFrame:
    """Read ``path`` in ``fmt`` with ``schema``; never infer.

    Parquet and ORC footers are compared with the declaration (a footer read,
    no data scan). Text formats take the schema as given.
    """
    name = table or os.path.basename(path.rstrip("/"))
    if fmt in ("parquet", "orc"):
        check_schema(stored_schema(spark, path, fmt), schema, name)
        return spark.read.format(fmt).schema(schema).load(path).select(*schema.names)
    if fmt == "csv":
        return read_csv(spark, path, schema)
    return spark.read.format(fmt).schema(schema).load(path)


# Stored schemas already read in this process, per application and path. The
# footer read behind a schema is a Spark job; a job that reads one table
# several times (once per instrument family) pays for it once.
_STORED: dict[tuple[str, str, str], StructType] = {}


def stored_schema(spark: SparkSession, path: str, fmt: str = "parquet") -> StructType:
    """The schema the files at ``path`` were written with (read once per path)."""
    key = (spark.sparkContext.applicationId, fmt, path)
    if key not in _STORED:
        _STORED[key] = spark.read.format(fmt).load(path).schema
    return _STORED[key]


def table_path(base_dir: str, table: str) -> str:
    return f"{base_dir.rstrip('/')}/{table}.parquet"


def read_input(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """One survey export or prior pick-list from ``base_dir`` by table name."""
    return read_declared(spark, table_path(base_dir, table), INPUT_SCHEMAS[table], table=table)


def scan_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row and column of the visits export, unchanged."""
    return read_input(spark, base_dir, "mooring")


def scan_instrument_records(
    spark: SparkSession, base_dir: str, families: Iterable[str] = FAMILIES
) -> DataFrame:
    """Audit columns of the chosen instrument tables, tagged by family.

    Each table is read with its own declared schema; repeated export rows are
    kept, so per-family counts equal the tables' row counts.
    """
    parts = []
    for family in families:
        if family not in FAMILIES:
            raise ValueError(f"unknown family {family!r}")
        records = read_input(spark, base_dir, family)
        parts.append(
            records.select(
                F.lit(family).alias("family"),
                "objectid",
                "globalid",
                "parentglobalid",
                "CreationDate",
                "EditDate",
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    # A value no export contains, so that only unquoted empty fields are NULL.
    "nullValue": "\u0001",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a headered CSV written by :func:`tidemark.sources.sinks.write_csv`.

    Empty unquoted fields are NULL, quoted empty fields are empty strings, and
    the text ``NA`` stays text.
    """
    return (
        spark.read.options(**CSV_OPTIONS)
        .option("mode", "FAILFAST")
        .option("multiLine", "true")
        .schema(schema)
        .csv(path)
    )


def read_input_in_order(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Like :func:`read_input`, plus the stored row order as ``__file``, ``__row``.

    Uses the file source's hidden ``_metadata`` column, so the order is the
    order inside the files whatever the split of the scan.
    """
    path = table_path(base_dir, table)
    schema = INPUT_SCHEMAS[table]
    check_schema(stored_schema(spark, path), schema, table)
    raw = spark.read.schema(schema).parquet(path)
    return raw.select(
        *schema.names,
        F.col("_metadata.file_path").alias("__file"),
        F.col("_metadata.row_index").alias("__row"),
    )
