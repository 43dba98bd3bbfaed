"""Session-level helpers: shared work folders and recommended settings.

Operators never create a session or read the clock; jobs that must write
intermediate tables (to cut lineage, or because a step's contract is a
written table) put them under the cluster's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Session settings the jobs are designed for. Shuffle partitions are set high
# enough for the largest stage (about 128 MB each at the largest input) and
# adaptive execution coalesces them for the small stages; skewed join
# partitions are split at run time; broadcasts happen only under the runtime
# size threshold, after the build side's real size is known.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
}


def shuffle_partitions_for(input_bytes: int, target_bytes: int = 128 * 1024 * 1024,
                           minimum: int = 200) -> int:
    """Shuffle partitions for a job reading ``input_bytes``: enough that the
    largest shuffle's partitions stay near ``target_bytes`` (adaptive execution
    merges them back for small stages). 100 TB gives about 800,000."""
    return max(minimum, -(-input_bytes // target_bytes))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Where none is named, it is a folder under the session's warehouse, which
    executors share as well; a machine-local temporary folder would not survive
    the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    return (root or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_work").rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def apply_recommended_conf(spark: SparkSession) -> None:
    """Pin UTC and turn on adaptive execution for an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on every executor's Python workers.

    Zips the installed package once per application and adds it with
    ``addPyFile``; clusters that install the package on their workers do not
    need this.
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_threadpulse_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="threadpulse-pkg-"), "threadpulse.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, parent))
    sc.addPyFile(archive)
    sc._threadpulse_shipped = True
