"""The table store: Parquet tables under one shared warehouse folder.

Plain Parquet has no row-level DML, so every change is expressed as a whole write:

- ``replace_table`` writes the new contents to a folder beside the table and then swaps the
  two by renaming, so a failure leaves the old table readable and a table may be rebuilt
  from itself;
- ``append_table`` adds files, partitioned by a date where the table has one;
- ``overwrite_partitions`` rewrites only the date partitions present in the new data
  (dynamic partition overwrite), which is how upserts touch only the batch's dates;
- ``create_if_absent`` writes a table only when none exists.

The warehouse root comes from ``spark.tripmart.warehouse`` or, failing that, from the
cluster's shared ``spark.checkpoint.dir``. Only a local-mode session without either
falls back to a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WAREHOUSE_CONF = "spark.tripmart.warehouse"
SCRATCH_CONF = "spark.tripmart.scratch"  # the temporary folder of a local session without a warehouse

# A task reads thousands of rows at once, which for whole response bodies would be hundreds of MB.
# Tables of bodies are written in row groups of few rows, and read from elsewhere in batches of few rows.
BODY_ROWS = "128"
BODY_GROUPS = {"parquet.block.row.count.limit": BODY_ROWS}
BATCH_CONF = "spark.sql.parquet.columnarReaderBatchSize"


def _context(spark: SparkSession):
    """The session's SparkContext, or None for a remote (Spark Connect) session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def _hadoop_fs(spark: SparkSession, path: str):
    sc = _context(spark)
    if sc is None:
        return None, None
    p = sc._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(sc._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    fs, p = _hadoop_fs(spark, path)
    if fs is not None:
        return bool(fs.exists(p))
    try:
        spark.read.format("binaryFile").load(path).select("path").limit(1).collect()
        return True
    except Exception:
        return False


def _remove_own(spark: SparkSession, path: str) -> None:
    """Deletes a folder this module created earlier in the same call (staging only).

    Without file-system access (a remote session) the folder is left in place.
    """
    fs, p = _hadoop_fs(spark, path)
    if fs is not None:
        fs.delete(p, True)


def _rename(spark: SparkSession, source: str, target: str) -> None:
    fs, p = _hadoop_fs(spark, source)
    if fs is None:
        raise RuntimeError("replacing a table needs a session with file-system access")
    if not fs.rename(p, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)):
        raise OSError(f"could not rename {source} to {target}")


def warehouse_root(spark: SparkSession) -> str:
    """The shared folder tables are written under."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root.rstrip("/")
    sc = _context(spark)
    ckpt = spark.conf.get("spark.checkpoint.dir", None) or (sc.getCheckpointDir() if sc is not None else None)
    if ckpt:
        return ckpt.rstrip("/") + "/tripmart"
    if str(spark.conf.get("spark.master", "")).startswith("local"):
        root = spark.conf.get(SCRATCH_CONF, None) or tempfile.mkdtemp(prefix="tripmart-")
        spark.conf.set(SCRATCH_CONF, root)
        return root
    raise RuntimeError(f"set {WAREHOUSE_CONF} or spark.checkpoint.dir to a folder shared by the cluster")


class Warehouse:
    """A folder of named Parquet tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_session(cls, spark: SparkSession) -> Warehouse:
        return cls(spark, warehouse_root(spark))

    def scoped(self, name: str) -> Warehouse:
        """A fresh sub-warehouse for one run of a job, so that runs never collide."""
        return Warehouse(self.spark, f"{self.root}/{name}-{uuid.uuid4().hex[:12]}")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        return path_exists(self.spark, self.path(table))

    def read(self, table: str, schema: T.StructType) -> DataFrame:
        return read_stored(self.spark, self.path(table), schema)


def clustered(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """``df`` rebalanced by its partition columns before a partitioned write.

    Without it, every task writes one file per partition value it holds, so a table
    written by thousands of tasks gets thousands of small files per date. The rebalance
    hint lets adaptive execution give each partition value files of the advisory size,
    and split a value that holds too much into several tasks.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads a stored table with its declared schema, columns in declared order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def seed_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Writes the first version of a table; fails if the table already exists."""
    clustered(df, partition_by).write.mode("errorifexists").partitionBy(*partition_by).parquet(path)


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Appends rows to a table (creating it when absent)."""
    clustered(df, partition_by).write.mode("append").partitionBy(*partition_by).parquet(path)


def append_missing(df: DataFrame, path: str) -> None:
    """Appends the rows of ``df`` that the table lacks, so that a rerun adds nothing (NULLs equal NULLs)."""
    spark = df.sparkSession
    if path_exists(spark, path):
        df = df.exceptAll(read_stored(spark, path, df.schema))
    append_table(df, path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Rewrites only the partitions present in ``df``; other partitions stay as they are."""
    (clustered(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def create_if_absent(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> bool:
    """Writes ``df`` only when no table exists at ``path``; returns whether it wrote."""
    if path_exists(df.sparkSession, path):
        return False
    clustered(df, partition_by).write.mode("ignore").partitionBy(*partition_by).parquet(path)
    return True


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replaces a table in full, safely.

    The new contents are written once, to a folder beside the table; if that fails the
    table is untouched. Then the old table is renamed to ``<path>.replaced-<id>`` and the new one
    takes its place; if that fails the old one is put back. The replaced table stays on
    disk, so that it can be restored; remove it when it is no longer needed.
    """
    spark = df.sparkSession
    if not path_exists(spark, path):
        seed_table(df, path, partition_by)
        return
    run = uuid.uuid4().hex[:12]
    staging, replaced = f"{path.rstrip('/')}.staging-{run}", f"{path.rstrip('/')}.replaced-{run}"
    try:
        seed_table(df, staging, partition_by)
    except Exception:
        _remove_own(spark, staging)
        raise
    _rename(spark, path, replaced)
    try:
        _rename(spark, staging, path)
    except Exception:
        _rename(spark, replaced, path)
        raise


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def body_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Within it, jobs read Parquet files in batches small enough for rows with whole response bodies."""
    return _setting(spark, BATCH_CONF, BODY_ROWS)


def quick_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Within it, the folders of up to 1000 dates are listed directly, where Spark would start a job for every 32 or more.

    For many small loads into tables stored by date, which list their folders over and over.
    """
    return _setting(spark, "spark.sql.sources.parallelPartitionDiscovery.threshold", "1000")


def materialize(df: DataFrame, near: str) -> tuple[DataFrame, str]:
    """Writes ``df`` to a fresh folder beside ``near`` and returns it read back, with the folder.

    Used for a load's batch: it is computed once, later steps read it instead of
    recomputing it, its lineage is cut, and its size is known from its files, which is
    what Spark's broadcast decision checks. Drop it with ``drop_materialized``.
    """
    path = f"{near.rstrip('/')}.batch-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def materialize_bodies(df: DataFrame, near: str, partition_by: Sequence[str] = ()) -> tuple[DataFrame, str]:
    """``materialize`` for rows with whole response bodies, which are read and written few at a time."""
    path = f"{near.rstrip('/')}.batch-{uuid.uuid4().hex[:12]}"
    with body_batches(df.sparkSession):
        df.write.mode("errorifexists").options(**BODY_GROUPS).partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def drop_materialized(spark: SparkSession, path: str) -> None:
    """Removes a folder written by ``materialize`` in the same run."""
    if ".batch-" not in path.rsplit("/", 1)[-1]:
        raise ValueError(f"not a batch folder: {path}")
    _remove_own(spark, path)


def write_and_read(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replaces the table at ``path`` with ``df`` and returns the stored rows, typed as ``df``."""
    replace_table(df, path, partition_by)
    return read_stored(df.sparkSession, path, df.schema)
