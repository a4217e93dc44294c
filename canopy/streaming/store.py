"""Tables that a stream updates together, with one commit for each micro-batch.

A table is a set of *runs*: Parquet folders that are written once.  A
micro-batch adds a small run to each table that it changes, and then a commit
that names the runs of all tables.  Readers start from the last commit, so they
see all of a micro-batch or nothing.  A micro-batch that is repeated after a
restart starts from the last commit before it.

Runs are merged like the digits of a counter: once a level has
:data:`MERGE` runs, they become one run of the next level, with one row for
each key.  So a table has few runs at any time, and a row is copied only a
few times however long the stream runs.  Replaced runs are removed if this
process made them; :meth:`Store.unused` lists those of earlier ones.

Runs are partitioned by a hash of the column that rows are looked up by, so
that finding the rows of a few keys reads only their parts.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.operators.matching import among

#: Runs of a level that are merged into one of the next.
MERGE = 6
BUCKETS = 16


@dataclass(frozen=True)
class Table:
    """Columns, the key of a row (none: all rows are kept), and the column that rows are looked up by.

    The rows of a key replace each other, or add up if the table holds ``sums``.
    """

    schema: str
    key: tuple[str, ...] = ()
    lookup: str | None = None
    sums: bool = False


def _bucket(value: Column) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(BUCKETS)).cast("int")


def _merged(rows: DataFrame, table: Table) -> DataFrame:
    """One row for each key: the one that the latest micro-batch wrote, or the sum of all."""
    if not table.key:
        return rows
    others = [c for c in rows.columns if c not in table.key]
    if table.sums:
        return rows.groupBy(*table.key).agg(*(F.max(c).alias(c) if c == "batch" else F.sum(c).alias(c) for c in others)).select(*rows.columns)
    packed = F.max_by(F.struct(*others), "batch").alias("_row")
    return rows.groupBy(*table.key).agg(packed).select(*(F.col(c) if c in table.key else F.col(f"_row.{c}").alias(c) for c in rows.columns))


@dataclass
class Update:
    """The tables as one micro-batch sees and changes them."""

    store: Store
    batch: int
    runs: dict[str, list[tuple[str, int]]] = field(default_factory=dict)

    def rows(self, name: str, only: list[tuple[str, int]] | None = None) -> DataFrame:
        """All stored rows of a table with the ``batch`` that wrote them, older versions included."""
        table, spark = self.store.tables[name], self.store.spark
        schema = f"{table.schema}, batch BIGINT" + (", bucket INT" if table.lookup else "")
        runs = self.runs.get(name, []) if only is None else only
        if not runs:
            return spark.createDataFrame([], schema)
        reader = spark.read.schema(f"{schema}, run STRING").option("basePath", f"{self.store.folder}/{name}")
        return reader.parquet(*(f"{self.store.folder}/{path}" for path, _ in runs)).drop("run")

    def current(self, name: str, keys: DataFrame | None = None, columns: tuple[str, ...] = ()) -> DataFrame:
        """The row of each key as it stands, or only the rows whose lookup column is among ``keys`` (one column).

        ``columns`` are those wanted besides the key; without any, all are returned.
        """
        table, rows = self.store.tables[name], self.rows(name)
        if columns:
            rows = rows.select(*dict.fromkeys((*table.key, *columns, "batch", *((table.lookup, "bucket") if table.lookup else ()))))
        if keys is not None:
            wanted = keys.toDF(table.lookup).distinct().withColumn("bucket", _bucket(F.col(table.lookup)))
            rows = rows.join(wanted, [table.lookup, "bucket"], "left_semi")
            if table.lookup in table.key:  # rows of a key share a bucket, so they lie together after the join
                return _merged(rows, replace(table, key=(*table.key, "bucket"))).drop("bucket", "batch")
        return _merged(rows.drop("bucket"), table).drop("batch")

    def likely(self, name: str, keys: DataFrame) -> DataFrame:
        """The rows whose lookup column is among ``keys`` (one column) as they stand, and maybe some others.

        For a join on the lookup column: others are left out before any row is shuffled, and that join moves the rest only once.
        """
        table = self.store.tables[name]
        wanted = keys.toDF(table.lookup)
        buckets = F.broadcast(wanted.select(_bucket(F.col(table.lookup)).alias("bucket")).distinct())
        rows = among(self.rows(name).join(buckets, "bucket", "left_semi"), wanted, table.lookup)
        return _merged(rows.drop("bucket"), table).drop("batch")

    def without_key(self, name: str) -> DataFrame:
        """Rows whose lookup column is null."""
        column = self.store.tables[name].lookup
        return self.rows(name).where(F.col(column).isNull() & (F.col("bucket") == _bucket(F.lit(None).cast("string"))))

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Add rows to a table and return them as stored."""
        run = self._run(name, rows.withColumn("batch", F.lit(self.batch).cast("bigint")), 0)
        self.runs[name] = [*self.runs.get(name, []), run]
        return self.rows(name, [run]).drop("batch", "bucket")

    def _run(self, name: str, rows: DataFrame, level: int) -> tuple[str, int]:
        table, path = self.store.tables[name], f"{name}/run={self.batch}-{uuid.uuid4().hex}"
        columns = [f.split()[0] for f in table.schema.split(", ")]
        rows = rows.select(*columns, "batch")
        if table.lookup:
            # Not repartition(): one task would sort a whole bucket, however much of the table it holds.
            rows = rows.withColumn("bucket", _bucket(F.col(table.lookup))).hint("rebalance", "bucket").sortWithinPartitions("bucket", table.lookup)
        writer = rows.write.partitionBy("bucket") if table.lookup else rows.write
        self.store.made.add(path)
        writer.parquet(f"{self.store.folder}/{path}")
        return path, level

    def commit(self) -> None:
        """Merge full levels, and make the changes visible."""
        for name in self.runs:
            level = 0
            while [n for _, n in self.runs[name]].count(level) >= MERGE:
                self._merge(name, level)
                level += 1
        self.store._commit(self.batch, self.runs)

    def _merge(self, name: str, level: int) -> None:
        old = [run for run in self.runs[name] if run[1] == level]
        merged = self._run(name, _merged(self.rows(name, old).drop("bucket"), self.store.tables[name]), level + 1)
        self.runs[name] = [run for run in self.runs[name] if run[1] != level] + [merged]


class Store:
    """A folder with the tables of one stream."""

    def __init__(self, spark: SparkSession, folder: str, tables: dict[str, Table]):
        self.spark, self.folder, self.tables = spark, folder.rstrip("/"), tables
        self.made: set[str] = set()
        self._jvm = spark.sparkContext._jvm
        self._fs = self._path("").getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}" if name else self.folder)

    def _commits(self) -> list[tuple[int, int]]:
        """Micro-batch and attempt of every commit, in order."""
        folder = self._path("commits")
        names = [s.getPath().getName() for s in self._fs.listStatus(folder)] if self._fs.exists(folder) else []
        return sorted(tuple(map(int, n.removesuffix(".json").split("-"))) for n in names if n.endswith(".json") and not n.startswith("."))

    def _runs(self, commit: tuple[int, int]) -> dict[str, list[tuple[str, int]]]:
        source = self._fs.open(self._path("commits/{}-{}.json".format(*commit)))
        try:
            runs = json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8"))
        finally:
            source.close()
        return {name: [(path, level) for path, level in found] for name, found in runs.items()}

    def begin(self, batch: int) -> Update:
        """Start a micro-batch from the last commit before it."""
        before = [c for c in self._commits() if c[0] < batch]
        return Update(self, batch, self._runs(before[-1]) if before else {})

    def last(self) -> Update:
        """The tables as of the last commit."""
        return self.begin(1 << 62)

    def _commit(self, batch: int, runs: dict[str, list[tuple[str, int]]]) -> None:
        commits = self._commits()
        attempt = sum(1 for b, _ in commits if b == batch)
        hidden, name = self._path(f"commits/.{batch}-{uuid.uuid4().hex}"), self._path(f"commits/{batch}-{attempt}.json")
        out = self._fs.create(hidden)
        out.writeBytes(json.dumps(runs))
        out.close()
        if not self._fs.rename(hidden, name):
            raise OSError(f"could not commit micro-batch {batch} in {self.folder}")
        # Readers may still be at the commit before, so what that names stays for now.
        needed = {path for found in (runs, self._runs(commits[-1]) if commits else {}) for own in found.values() for path, _ in own}
        for path in self.made - needed:
            self._fs.delete(self._path(path), True)
        self.made &= needed

    def unused(self) -> list[str]:
        """Runs that the last commit doesn't name, such as those of a process that was stopped."""
        needed = {path for found in self.last().runs.values() for path, _ in found}
        tables = [n for n in self.tables if self._fs.exists(self._path(n))]
        stored = [f"{n}/{s.getPath().getName()}" for n in tables for s in self._fs.listStatus(self._path(n))]
        return sorted(set(stored) - needed)
