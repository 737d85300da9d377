"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

_stored: ContextVar[list[str] | None] = ContextVar("stored", default=None)


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "hyperspread", driver_memory: str | None = None
) -> SparkSession:
    """Create (or get) a session with the settings the jobs rely on.

    Adaptive execution re-plans joins at run time (broadcast when a side turns
    out small, split skewed partitions), which the jobs lean on instead of hints.
    ``driver_memory`` only takes effect when this call starts the JVM (local mode).
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only a
    local-mode session without one gets a fresh folder of its own; a cluster
    session must name a shared folder, since executor-local disks do not survive
    executor loss.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if root:
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running hyperspread jobs on a cluster")
    # The setting is fixed once the context runs, so a local session gets a
    # checkpoint folder of its own through the context instead.
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hyperspread-"))
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the work root for one run's output."""
    return f"{work_root(spark)}/hyperspread/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def _dropping_shuffles(spark: SparkSession) -> Iterator[None]:
    """Inside, Spark deletes a query's shuffle files when it ends: a stored table doesn't need them, and layers would pile them up."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as a Parquet table under the shared work folder and read it back.

    Iterative jobs use this so the plan does not grow with every layer and a lost
    executor does not force recomputation from the first layer. The rows are
    computed once (a reliable RDD checkpoint would compute them twice), and the
    table read back carries its real size, so the planner's broadcast choices
    for it rest on measured bytes rather than estimates.
    """
    path = scratch_path(df.sparkSession, name)
    made = _stored.get()
    if made is not None:
        made.append(path)
    with _dropping_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def store_bucketed(df: DataFrame, name: str, keys: list[str], buckets: int) -> DataFrame:
    """As ``cut_lineage``, with rows of equal ``keys`` in the same one of ``buckets`` files, so that joins on them don't move the table.

    ``df`` should be made from ``repartition(buckets, *keys)``; else each of its partitions writes a file for each bucket.
    Spark knows buckets from its catalog alone, which lists the table under its folder's name until the session ends, or
    until it is dropped where the catalog outlives sessions.
    """
    path = scratch_path(df.sparkSession, name)
    made = _stored.get()
    if made is not None:
        made.append(path)
    table = path.rsplit("/", 1)[1].replace("-", "_")
    with _dropping_shuffles(df.sparkSession):
        df.write.format("parquet").bucketBy(buckets, *keys).option("path", path).saveAsTable(table)
    return df.sparkSession.table(table)


def complete_tables(spark: SparkSession, pattern: str) -> list[str]:
    """Paths of the tables matching ``pattern`` that were written to the end."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    return [f.getPath().getParent().toString() for f in found]


@contextmanager
def removing_stored_stages(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that :func:`cut_lineage` and :func:`store_bucketed` write inside this block, once it ends.

    Results are lazy and read those tables, so write or collect them inside the block::

        with removing_stored_stages(spark):
            spread_layers(prepared, layers=3).write.parquet(target)
    """
    made: list[str] = []
    token = _stored.set(made)
    try:
        yield
    finally:
        _stored.reset(token)
        for path in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def cut_lineage_of(spark: SparkSession, make: Callable[[], DataFrame], name: str = "stage") -> DataFrame:
    """``cut_lineage`` of what ``make`` returns; the tables that ``make`` stored on the way are removed at once."""
    with removing_stored_stages(spark):
        result = cut_lineage(make(), name)
        path = _stored.get().pop()
    if _stored.get() is not None:
        _stored.get().append(path)
    return result
