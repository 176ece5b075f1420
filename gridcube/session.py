"""Session settings and shared-storage locations.

The library never builds its own cluster session: callers pass one in. The
helpers here read the settings a job depends on (where tables and checkpoints
live) and apply the SQL settings the operators assume.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# SQL settings the jobs rely on: adaptive execution coalesces small shuffle
# partitions and splits skewed join partitions at run time. Under ANSI rules
# the size of a missing array is null; the operators use try_* functions where
# input may be malformed.
REQUIRED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}

# Archive files are read in parts of this size. A stored cell takes some 4 bytes
# and 180 in memory, so that a part of the usual 128 MB, sorted for a shuffle,
# would fill the memory of a task and spill to disk.
READ_PART = "8m"

# Session setting naming a shared folder for written tables. When unset,
# tables go below the checkpoint folder the cluster names.
WAREHOUSE_CONF = "gridcube.warehouse"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers.

    Pandas UDFs and the image writer run in executor-side Python processes;
    the package is zipped once per application and sent with ``addPyFile``.
    """
    import os
    import tempfile
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    base = os.path.dirname(pkg)
    fd, archive = tempfile.mkstemp(prefix="gridcube-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for root, _dirs, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(root, f)
                    z.write(full, os.path.relpath(full, base))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


def configure(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings the operators assume and ship the package."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    ship_package(spark)
    return spark


def read_in_small_parts(spark: SparkSession) -> None:
    """Let each task read few enough stored cells to sort them in memory."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", READ_PART)


def session_checkpoint_dir(spark: SparkSession) -> str | None:
    """The checkpoint folder the session names, applied to its context, or None."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        named = spark.conf.get("spark.checkpoint.dir", None)
        if named:
            sc.setCheckpointDir(named)
            root = sc.getCheckpointDir()
    return root or None


def warehouse_root(spark: SparkSession) -> str:
    """Shared folder under which jobs write their tables.

    In order: the ``gridcube.warehouse`` setting, the checkpoint folder,
    then the session's SQL warehouse folder.
    """
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root.rstrip("/")
    ckpt = session_checkpoint_dir(spark)
    if ckpt:
        return ckpt.rstrip("/") + "/gridcube-tables"
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/gridcube-tables"


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the warehouse for one run of a job."""
    return f"{warehouse_root(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def materialize_small(df: DataFrame) -> DataFrame:
    """Compute a small derived table once and reuse it.

    With a checkpoint folder named by the session the table is checkpointed
    there, which also cuts its lineage; otherwise it is persisted (memory,
    then disk), and lost blocks are recomputed from the lineage. Meant for
    header, zone and request tables, never for cells.
    """
    from pyspark import StorageLevel

    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    if session_checkpoint_dir(df.sparkSession):
        # The checkpoint is written from the cached blocks, not recomputed.
        out = cached.checkpoint(eager=True)
        cached.unpersist()
        return out
    cached.count()
    return cached


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast of ``df`` only when it has at most ``max_rows`` rows.

    The count is one small job; beyond the bound the plain DataFrame is
    returned and the planner keeps a shuffle join.
    """
    from pyspark.sql import functions as F

    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
