"""Session settings the library relies on, and shared storage locations.

Lineage is cut with ``DataFrame.checkpoint()``, which writes to the folder the
cluster names in ``spark.checkpoint.dir``.  Only a local-mode session without
that setting (tests, a laptop) gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

#: Session settings every job expects: UTC for window boundaries and day
#: stamps, duplicate JSON keys resolved as "last one wins", adaptive
#: execution so joins and aggregates re-plan on runtime sizes and skew, and
#: Arrow batches bounded by size, since a row may hold a very long text.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8388608",
}


#: More settings for jobs over nested documents.  Their texts repeat each
#: other, so a file or a shuffled partition holds many times its size in rows.
#: Spark measures both as stored: it must not broadcast a table for its small
#: file, and tasks get smaller partitions.
DOCUMENT_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.sources.fileCompressionFactor": "16.0",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
}


def prepare(spark: SparkSession, more: dict[str, str] | None = None) -> SparkSession:
    """Apply :data:`REQUIRED_CONF`, and ``more`` settings if given, to the session and return it."""
    for key, value in (REQUIRED_CONF | (more or {})).items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, configuring Spark to use it.

    The folder comes from ``spark.checkpoint.dir`` (or one already set on the
    SparkContext).  When neither is set and the master is local, a fresh
    private folder is created; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster"
            )
        configured = tempfile.mkdtemp(prefix="canopy-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def cut_lineage(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and read it back.

    Iterative operators call this once per round so that plans stay small, a
    lost executor recomputes at most one round, and the next round's joins
    are planned on measured file sizes.  Unlike ``checkpoint()``, the rows are
    computed once: the write is the only job.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared checkpoint folder for job outputs."""
    base = checkpoint_dir(spark).rstrip("/")
    path = f"{base}/canopy-{name}-{uuid.uuid4().hex}"
    passing = _PASSING.get()
    if passing is not None:
        passing.append(path)
    return path


#: Folders given out inside :func:`passing_scratch`.
_PASSING: ContextVar[list[str] | None] = ContextVar("passing", default=None)


@contextmanager
def passing_scratch(spark: SparkSession) -> Iterator[None]:
    """Remove the folders that :func:`scratch_path` gives out inside the block when it ends.

    For the steps of a micro-batch: a stream would fill the disk with them.
    """
    made: list[str] = []
    token = _PASSING.set(made)
    try:
        yield
    finally:
        _PASSING.reset(token)
        for path in made:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
