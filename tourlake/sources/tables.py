"""Stored model tables.

A table is a folder of numbered versions. A full build writes all rows as a
snapshot; a load writes only the rows it changed, as a change set beside it.
Reading a version combines the last snapshot before it with the change sets
since. Once these have grown large or many, they are folded into a new
snapshot, so reading stays cheap.

Spark's job commit writes the ``_SUCCESS`` marker last, and readers only open
versions that have it. A load that stops part-way therefore leaves the state
before it in place and readable, and a rerun simply writes the next number.
One writer per table is assumed. Old versions are kept; pruning them is left
to the operator's retention policy.

A folder's name tells how to read it, e.g. ``changes-00000007.key-personid``,
so a version and what is known of it appear together or not at all.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourlake.operators.incremental import align_columns, merge_upsert
from tourlake.operators.relational import latest_per_key

_FOLDER = re.compile(r"^(snapshot|folded|changes)-(\d{8})((?:\.[^.]+)*)$")

DELETED = "_deleted"

#: Change sets are folded in when they hold this share of the snapshot's bytes, or are this many.
FOLD_SHARE, FOLD_COUNT = 0.5, 16


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath, jvm


@dataclass(frozen=True)
class Buckets:
    """Rows dealt by a hash of ``column`` into ``n`` buckets, within a folder for each value of ``within``.

    Tables with equal buckets are joined on the column without a shuffle,
    and filters on ``within`` skip the other folders.
    """

    column: str
    n: int
    within: str


@dataclass(frozen=True)
class _Version:
    number: int
    kind: str
    path: str
    key: str | None
    buckets: Buckets | None
    sources: dict[str, int]


def _notes(key: str | None = None, buckets: Buckets | None = None, sources: dict[str, int] | None = None) -> str:
    notes = [f"key-{key}"] if key else []
    if buckets:
        notes.append(f"buckets-{buckets.within}-{buckets.column}-{buckets.n}")
    notes += [f"from-{name}-{number}" for name, number in (sources or {}).items()]
    return "".join(f".{note}" for note in notes)


class SnapshotTable:
    """A stored table with numbered versions."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _listing(self) -> list[tuple[_Version, bool]]:
        """Every version with whether it is complete, oldest first."""
        fs, jpath, jvm = _hadoop_fs(self.spark, self.path)
        if not fs.exists(jpath):
            return []
        found = []
        for status in fs.listStatus(jpath):
            name = status.getPath().getName()
            m = _FOLDER.match(name)
            if not m or not status.isDirectory():
                continue
            notes = [note.split("-") for note in m[3].split(".")[1:]]
            buckets = next((Buckets(column, int(n), within) for kind, within, column, n in (x for x in notes if x[0] == "buckets")), None)
            key = next((x[1] for x in notes if x[0] == "key"), None)
            sources = {x[1]: int(x[2]) for x in notes if x[0] == "from"}
            done = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            found.append((_Version(int(m[2]), m[1], f"{self.path}/{name}", key, buckets, sources), bool(done)))
        return sorted(found, key=lambda x: x[0].number)

    def _complete(self, until: int | None = None) -> list[_Version]:
        return [v for v, done in self._listing() if done and (until is None or v.number <= until)]

    def versions(self) -> list[int]:
        """Numbers of the complete versions, oldest first."""
        return [v.number for v in self._complete()]

    def exists(self) -> bool:
        return bool(self.versions())

    def sources(self) -> dict[str, int]:
        """The versions of other tables that the newest version was made from, as its writer stated them."""
        complete = self._complete()
        return complete[-1].sources if complete else {}

    def read(self, version: int | None = None) -> DataFrame | None:
        """The table as of ``version`` (default: the newest), or None before the first publish."""
        complete = self._complete(version)
        if not complete:
            return None
        base = max(i for i, v in enumerate(complete) if v.kind != "changes")
        rows = self._rows(complete[base])
        if complete[base + 1 :]:
            key = complete[-1].key
            rows = merge_upsert(rows, self._latest(complete[base + 1 :]), [key])
            rows = rows.where(F.col(DELETED).isNull() | ~F.col(DELETED)).drop(DELETED)
        return rows

    def changes(self, since: int | None) -> DataFrame | None:
        """The newest row of each key changed after version ``since``, with ``_deleted``.

        None if the table has been built anew since then, or ``since`` is
        None, as every row may have changed.
        """
        complete = self._complete()
        later = [v for v in complete if since is None or v.number > since]
        if since is None or any(v.kind == "snapshot" for v in later):
            return None
        sets = [v for v in later if v.kind == "changes"]
        return self._latest(sets) if sets else self.read().limit(0).withColumn(DELETED, F.lit(False))

    def _latest(self, sets: list[_Version]) -> DataFrame:
        """The last row that the change sets have for each key, with the newest set's columns."""
        rows = [self.spark.read.parquet(v.path) for v in sets]
        if len(rows) == 1:
            return rows[0]
        schema = rows[-1].schema
        numbered = [align_columns(r, schema).withColumn("_version", F.lit(v.number)) for r, v in zip(rows, sets)]
        return latest_per_key(reduce(DataFrame.unionByName, numbered), [sets[-1].key], ["_version"]).drop("_version")

    def name(self, view: str) -> None:
        """Enter the newest version as ``view`` in the session's catalog, for later sessions too if the catalog lasts.

        The view reads the files of that version, so name the table again after each load.
        """
        complete = self._complete()
        base = max(i for i, v in enumerate(complete) if v.kind != "changes")
        schema = self.read().schema
        names = ", ".join(_quoted(f.name) for f in schema)

        def rows(v: _Version, more: str = "") -> str:
            there = self.spark.read.parquet(v.path).columns
            values = [f"CAST({_quoted(f.name) if f.name in there else 'NULL'} AS {f.dataType.simpleString()}) AS {_quoted(f.name)}" for f in schema]
            return f"SELECT {', '.join(values)}{more} FROM parquet.{_quoted(v.path)}"

        sql, sets = rows(complete[base]), complete[base + 1 :]
        if sets:
            key = _quoted(sets[-1].key)
            changed = " UNION ALL ".join(rows(v, f", {DELETED}, {v.number} AS _version") for v in sets)
            sql = (
                f"WITH changed AS (SELECT last.* FROM (SELECT max_by(struct(*), _version) AS last FROM ({changed}) GROUP BY {key})) "
                f"SELECT {names} FROM ({sql}) AS base LEFT ANTI JOIN changed ON base.{key} = changed.{key} "
                f"UNION ALL SELECT {names} FROM changed WHERE NOT {DELETED}"
            )
        self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {sql}")

    def _rows(self, version: _Version) -> DataFrame:
        plain = self.spark.read.parquet(version.path)
        if not version.buckets:
            return plain
        # Spark knows buckets from its catalog alone, so each session enters the files there once.
        name, b = _catalog_name(version.path), version.buckets
        if not self.spark.catalog.tableExists(name):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in plain.schema)
            self.spark.sql(
                f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY (`{b.within}`) "
                f"CLUSTERED BY (`{b.column}`) SORTED BY (`{b.column}`) INTO {b.n} BUCKETS LOCATION '{version.path}'"
            )
            self.spark.catalog.recoverPartitions(name)
        return self.spark.table(name)

    def _write(
        self,
        df: DataFrame,
        kind: str,
        notes: str,
        buckets: Buckets | None = None,
        watch: Callable[[DataFrame], DataFrame] | None = None,
    ) -> int:
        listing = self._listing()
        number = listing[-1][0].number + 1 if listing else 1
        path = f"{self.path}/{kind}-{number:08d}{notes}"
        if buckets:
            # A task for each bucket of each folder, so that large tables are written by more tasks than buckets.
            df = df.repartition(F.pmod(F.hash(buckets.column), F.lit(buckets.n)), buckets.within)
        if watch:
            df = watch(df)
        if buckets:
            writer = df.write.partitionBy(buckets.within)
            writer = writer.bucketBy(buckets.n, buckets.column).sortBy(buckets.column)
            writer.format("parquet").option("path", path).saveAsTable(_catalog_name(path))
        else:
            df.write.mode("errorifexists").parquet(path)
        if number not in self.versions():
            raise RuntimeError(
                f"{path} has no _SUCCESS marker, so readers ignore it; "
                "set mapreduce.fileoutputcommitter.marksuccessfuljobs to true"
            )
        return number

    def publish(
        self,
        df: DataFrame,
        sort_by=None,
        spread: bool = False,
        buckets: Buckets | None = None,
        sources: dict[str, int] | None = None,
        watch: Callable[[DataFrame], DataFrame] | None = None,
    ) -> int:
        """Write ``df`` as the whole table and return the version's number.

        Rows are sorted within each output file by ``sort_by`` so that
        min/max statistics let later scans skip row groups. With ``spread``
        each file also holds a range of its own, so that scans of one range
        skip the other files; this sorts all rows across tasks. ``buckets``
        lays the files out for joins instead. ``watch`` gets the rows last, to
        observe what is stored. Fails if readers would not see
        the version, as the next load would then start from older rows or
        from none.
        """
        return self._write(_laid_out(df, sort_by, spread, buckets), "snapshot", _notes(None, buckets, sources), buckets, watch)

    def upsert(self, df: DataFrame, key: str, sort_by=None, spread: bool = False, sources: dict[str, int] | None = None) -> int:
        """Replace or add the rows of ``df`` by ``key``; those with ``_deleted`` set are removed.

        Writes only these rows. ``df`` has one row a key, and its columns
        become the table's. The first rows of a table are its snapshot.
        """
        if DELETED not in df.columns:
            df = df.withColumn(DELETED, F.lit(False))
        if not self.exists():
            return self.publish(df.where(~F.col(DELETED)).drop(DELETED), sort_by, spread, sources=sources)
        number = self._write(df, "changes", _notes(key, None, sources))
        if self._fold_due():
            base = [v for v in self._complete() if v.kind != "changes"][-1]
            rows = _laid_out(self.read(), sort_by, spread, base.buckets)
            return self._write(rows, "folded", _notes(None, base.buckets, sources), base.buckets)
        return number

    def _fold_due(self) -> bool:
        complete = self._complete()
        base = max(i for i, v in enumerate(complete) if v.kind != "changes")
        fs, _, jvm = _hadoop_fs(self.spark, self.path)
        sizes = [fs.getContentSummary(jvm.org.apache.hadoop.fs.Path(v.path)).getLength() for v in complete[base:]]
        return len(sizes) > FOLD_COUNT or sum(sizes[1:]) > FOLD_SHARE * sizes[0]


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _catalog_name(path: str) -> str:
    return f"tourlake_{hashlib.md5(path.encode()).hexdigest()}"


def _laid_out(df: DataFrame, sort_by, spread: bool, buckets: Buckets | None) -> DataFrame:
    if buckets or not sort_by:
        return df
    return (df.repartitionByRange(*sort_by) if spread else df).sortWithinPartitions(*sort_by)


def sink_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a lazy model under a name for SQL users without storing it."""
    df.createOrReplaceTempView(name)
    return df


def named_query(spark: SparkSession, name: str, sql: str, params: dict | None = None) -> DataFrame:
    """Run a parameterised SQL query and save it as view ``name`` for later queries.

    Parameters are bound by name (``:start``) rather than pasted into the
    text, so they are typed literals and Catalyst can fold and push them.
    """
    df = spark.sql(sql, args=params or {})
    df.createOrReplaceTempView(name)
    return df


@dataclass(frozen=True)
class RunStamp:
    """Load time and run id written on every row a run stores."""

    loaded_at: datetime
    run_id: str

    @classmethod
    def new(cls) -> "RunStamp":
        return cls(loaded_at=datetime.now(timezone.utc), run_id=uuid.uuid4().hex)

    def apply(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {"loaded_at": F.lit(self.loaded_at).cast("timestamp"), "run_id": F.lit(self.run_id)}
        )


class Warehouse:
    """Folder of stored model tables, one ``SnapshotTable`` per model name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.root}/{name}")

    def read(self, name: str, version: int | None = None) -> DataFrame | None:
        return self.table(name).read(version)

    @classmethod
    def in_checkpoint_dir(cls, spark: SparkSession, label: str) -> "Warehouse":
        """A fresh warehouse under the cluster's shared checkpoint folder.

        The folder is read from the session (``spark.checkpoint.dir`` or the
        context's checkpoint directory); it must be on storage every
        executor can reach.
        """
        base = shared_dir(spark)
        stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
        return cls(spark, f"{base}/tourlake-{label}-{stamp}-{uuid.uuid4().hex[:8]}")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    return base.rstrip("/")
