"""Sinks: headered CSV exports, versioned published tables and serving tables.

Published tables are never replaced in place. A refresh writes every table
of a run into a fresh version folder and then appends one commit row to the
store's log; readers take, per table, the newest committed version that
holds it. A run that fails part-way leaves its folder uncommitted, so the
previous tables stay current and intact, and its folder is never reused.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType, TimestampNTZType, TimestampType

from tidemark.sources.commit_log import CommitLog
from tidemark.sources.readers import read_csv

# Written NULLs are empty and unquoted; empty strings are written as "".
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def csv_ready(df: DataFrame) -> DataFrame:
    """Zone-less timestamps as text: ``yyyy-MM-dd HH:mm:ss``, fractions only when present."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (TimestampNTZType, TimestampType)):
            cols.append(F.col(field.name).cast("string").alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a headered CSV dataset at a new ``path``.

    Column names and order are kept; there is no index column. Each part file
    carries the header, so the dataset reads back with ``header=true``. An
    existing path is an error: exports go to a fresh version folder, and the
    newest export of a name replaces the older one for readers.
    """
    csv_ready(df).write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)


# Tables are written often and mostly read in part, so small files are worth the time.
COMPRESSION = "zstd"

# Keys of a table kept in buckets are spread over this many folders.
STATE_BUCKETS = 32


def bucket_of(*keys: str, buckets: int = STATE_BUCKETS) -> Column:
    """The bucket that rows with these key values lie in."""
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


@dataclass
class Version:
    """An open version of a store: tables written here are not yet current."""

    store: "VersionedStore"
    version: str
    written: dict[str, int]
    # The instant that the run counts its schedule from, if it has one.
    as_of: datetime | None = None
    parts: set[str] = field(default_factory=set)

    @property
    def path(self) -> str:
        return f"{self.store.root}/versions/{self.version}"

    def table_path(self, name: str) -> str:
        return f"{self.path}/{name}"

    def write(self, name: str, df: DataFrame, published: bool = True, count: bool = True, part: bool = False) -> int:
        """Write one table into this version; returns its row count (-1 if not counted).

        Unpublished tables (working state of the run) live in the version
        folder but are not listed by the commit. A ``part`` adds rows to a
        growing table instead of replacing it. The count reads the written
        files' footers.
        """
        path = self.table_path(name)
        df.write.mode("errorifexists").parquet(path, compression=COMPRESSION)
        rows = self.store.spark.read.parquet(path).count() if count else -1
        if published:
            self.written[name] = rows
            if part:
                self.parts.add(name)
        return rows

    def write_buckets(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        touched: Iterable[int],
        tidy: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Replace the ``touched`` buckets of table ``name`` by the rows of ``df``.

        All rows of ``df`` must belong to them. The other buckets stay as
        committed before, so a run writes in proportion to what it changes.
        ``tidy`` reduces rows that lie together; grouped by ``__bucket`` and
        other columns it needs no further shuffle.
        """
        path = self.table_path(name)
        bucketed = df.withColumn("__bucket", bucket_of(*keys)).repartition("__bucket")
        if tidy is not None:
            bucketed = tidy(bucketed)
        bucketed.write.mode("errorifexists").partitionBy("__bucket").parquet(path, compression=COMPRESSION)
        schema = StructType([*df.schema.fields, StructField("__bucket", IntegerType())])
        back = self.store.spark.read.schema(schema).parquet(path)
        rows = {r["__bucket"]: r["count"] for r in back.groupBy("__bucket").count().collect()}
        for bucket in touched:
            self.written[f"{name}/__bucket={bucket}"] = rows.pop(bucket, 0)
        if rows:
            raise ValueError(f"rows of {name} lie in buckets that were not named: {sorted(rows)}")

    def export_csv(self, name: str, df: DataFrame, count: bool = False) -> str:
        """Write ``df`` as a CSV dataset of this version; returns its path.

        After the commit, ``VersionedStore.current_path`` gives the newest export of ``name``.
        With ``count`` the file is read back for its number of rows.
        """
        path = self.table_path(name)
        write_csv(df, path)
        self.written[name] = read_csv(self.store.spark, path, df.schema).count() if count else -1
        return path

    def read(self, name: str) -> DataFrame:
        return self.store.spark.read.parquet(self.table_path(name))

    def commit(self, seq: int | None = None) -> int:
        """Make every table written here current; returns the commit sequence."""
        return self.store._commit(self, seq)


class VersionedStore:
    """Published tables under ``root`` with all-or-nothing refreshes."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = CommitLog(spark, f"{self.root}/_log")

    def begin(self, as_of: datetime | str | None = None) -> Version:
        stamp = datetime.now().strftime("%Y%m%dT%H%M%S")
        instant = datetime.fromisoformat(as_of) if isinstance(as_of, str) else as_of
        return Version(self, f"{stamp}-{uuid.uuid4().hex[:12]}", {}, instant)

    def _commits(self, before: int | None = None) -> list:
        """Commits that can still matter, oldest first.

        ``before`` (a sequence number) may lie as far back as the previous epoch of the log.
        """
        return [c for c in self.log.recent() if before is None or c["seq"] < before]

    def _append(self, version: str, tables: list[tuple], seq: int | None = None) -> int:
        step = seq
        if seq is None:
            commits = self._commits()
            seq = (commits[-1]["seq"] + 1) if commits else 1
        self.log.append((int(seq), version, datetime.now(), tables, step))
        return int(seq)

    def _commit(self, version: Version, seq: int | None) -> int:
        entries = [(n, int(r), version.version, version.as_of, n in version.parts) for n, r in version.written.items()]
        return self._append(version.version, entries, seq)

    def restore(self, version: str) -> int:
        """Make every table current again as it was right after ``version`` was committed.

        One commit names the folders that held those contents, so either all
        tables are restored or none, and nothing is computed anew. Tables
        first published later stay. Restoring twice changes nothing.
        """
        history = self.log.history()
        upto = next((i for i, c in enumerate(history) if c["version"] == version), None)
        if upto is None:
            raise KeyError(f"{version!r} was never committed in {self.root}")
        then = Snapshot(self, history[: upto + 1]).entries
        return self._append(self.begin().version, [tuple(e) for e in then.values() if not e["part"]])

    def current_versions(self, before: int | None = None) -> dict[str, tuple[str, int]]:
        """Per table, the ``(version, rows)`` that is current."""
        return {n: (e["version"], e["rows"]) for n, e in self.snapshot(before).entries.items()}

    def snapshot(self, before: int | None = None) -> "Snapshot":
        """The committed tables as of now (or before sequence ``before``), read once."""
        return Snapshot(self, self._commits(before))

    def last_seq(self, before: int | None = None) -> int | None:
        commits = self._commits(before)
        return commits[-1]["seq"] if commits else None

    def has(self, name: str, before: int | None = None) -> bool:
        return name in self.current_versions(before)

    def current_path(self, name: str, before: int | None = None) -> str:
        """Where the current version of table or export ``name`` lies."""
        versions = self.current_versions(before)
        if name not in versions:
            raise KeyError(f"no committed version of {name!r} in {self.root}")
        return f"{self.root}/versions/{versions[name][0]}/{name}"

    def read(self, name: str, before: int | None = None) -> DataFrame:
        """The current version of table ``name``."""
        return self.spark.read.parquet(self.current_path(name, before))

    def read_version(self, version: str, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/versions/{version}/{name}")

    def manifest(self) -> DataFrame:
        """``(table_name, rows)`` of every current table."""
        return self.catalogue().select("table_name", "rows")

    def catalogue(self) -> DataFrame:
        """``(table_name, rows, as_of)`` of every current table; ``as_of`` is its run's instant."""
        rows = [(n, e["rows"], e["as_of"]) for n, e in sorted(self.snapshot().entries.items())]
        return self.spark.createDataFrame(rows, "table_name string, rows bigint, as_of timestamp_ntz")


def publish(
    store: VersionedStore,
    tables: Mapping[str, Callable[[Version], DataFrame]],
    on_written: Callable[[str, int], None] | None = None,
    as_of: datetime | str | None = None,
) -> Version:
    """Write ``tables`` (in order) into one new version, then commit it.

    Each builder receives the open version, so a table can be derived from
    tables written before it (reading them back cuts the lineage). If any
    write or ``on_written`` raises, nothing is committed.
    """
    version = store.begin(as_of)
    for name, build in tables.items():
        rows = version.write(name, build(version))
        if on_written is not None:
            on_written(name, rows)
    version.commit()
    return version


class Snapshot:
    """A fixed view of a store's commits, so repeated lookups read the log once."""

    def __init__(self, store: VersionedStore, commits: list) -> None:
        self.store = store
        # The newest entry of every table, and every entry with the place of its commit.
        self.entries: dict[str, Row] = {}
        self.every: dict[str, list[tuple[int, str]]] = {}
        for place, commit in enumerate(commits):
            for entry in commit["tables"]:
                self.entries[entry["name"]] = entry
                self.every.setdefault(entry["name"], []).append((place, entry["version"]))

    def has(self, name: str) -> bool:
        return name in self.entries

    def _path(self, version: str, name: str) -> str:
        return f"{self.store.root}/versions/{version}/{name}"

    def _read(self, paths: list[str], schema: StructType | str) -> DataFrame:
        if not paths:
            return self.store.spark.createDataFrame([], schema)
        return self.store.spark.read.schema(schema).parquet(*paths)

    def read(self, name: str) -> DataFrame:
        return self.store.read_version(self.entries[name]["version"], name)

    def read_buckets(self, name: str, schema: StructType | str, only: Iterable[int] | None = None) -> DataFrame:
        """A table kept in buckets, or just the buckets named by ``only``."""
        wanted = None if only is None else {f"{name}/__bucket={b}" for b in only}
        held = [
            self._path(e["version"], n)
            for n, e in self.entries.items()
            if n.startswith(f"{name}/__bucket=") and e["rows"] > 0 and (wanted is None or n in wanted)
        ]
        return self._read(held, schema)

    def _deltas(self, name: str) -> list[str]:
        base = self.every.get(f"{name}@base", [(-1, "")])[-1][0]
        return [version for place, version in self.every.get(name, []) if place > base]

    def read_all(self, name: str, schema: StructType) -> DataFrame:
        """A growing table: its last compacted base plus the parts since.

        Parts of table ``name`` may be compacted into ``name@base`` (the whole
        table as of that commit, including that commit's part); parts
        committed with or before the base are then skipped.
        """
        base = f"{name}@base"
        paths = [self._path(self.entries[base]["version"], base)] if base in self.entries else []
        return self._read(paths + [self._path(v, name) for v in self._deltas(name)], schema)

    def deltas_since_base(self, name: str) -> int:
        """How many parts a read of ``name`` has to union."""
        return len(self._deltas(name))


def _finish(futures: list[Future]) -> None:
    """Wait for all, then raise the first error."""
    for error in [f.exception() for f in futures]:
        if error is not None:
            raise error


def publish_groups(
    store: VersionedStore,
    groups: Sequence[Mapping[str, Callable[[Version], DataFrame]]],
    on_written: Callable[[str, int], None] | None = None,
    as_of: datetime | str | None = None,
    csv: Sequence[str] = (),
) -> Version:
    """Like :func:`publish`, with independent groups of tables written concurrently.

    Tables inside a group are written in order (later ones may read earlier
    ones); the groups run as concurrent Spark jobs from a small thread pool.
    Tables named by ``csv`` are then exported as ``<name>.csv`` too. The version
    is committed only after all of this finished without error.
    """
    version = store.begin(as_of)
    lock = threading.Lock()

    def run(group: Mapping[str, Callable[[Version], DataFrame]]) -> None:
        for name, build in group.items():
            rows = version.write(name, build(version))
            if on_written is not None:
                with lock:
                    on_written(name, rows)

    with ThreadPoolExecutor(max_workers=max(1, len(groups))) as pool:
        _finish([pool.submit(run, g) for g in groups])
        _finish([pool.submit(version.export_csv, f"{n}.csv", version.read(n), count=True) for n in csv])
    version.commit()
    return version
