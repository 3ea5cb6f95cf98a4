"""Session helpers: shared scratch folders, the job catalog database, and reports.

Scratch data lives below the folder the cluster names in ``spark.checkpoint.dir``
(shared storage on a cluster), never on a machine-local temporary folder.
"""

from __future__ import annotations

import logging
import re
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

log = logging.getLogger("quarry")

# Values a job reports besides its result table (training cost, test error, ...),
# kept by job name for the current Python process.
REPORTS: dict[str, dict] = {}


def report(job: str, **values) -> dict:
    """Record and log the side results of a job."""
    REPORTS[job] = dict(values)
    log.info("%s: %s", job, values)
    return REPORTS[job]


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder on storage "
            "that every executor can reach"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use the configured shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder for one run of a job."""
    return f"{checkpoint_root(spark)}/quarry/{label}-{uuid.uuid4().hex[:12]}"


def stable_dir(spark: SparkSession, label: str) -> str:
    """A folder that stays the same across runs (stored models)."""
    return f"{checkpoint_root(spark)}/quarry/{label}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder or file is there, on any storage that Spark reads."""
    try:
        spark.read.option("recursiveFileLookup", True).text(path).schema
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def hive_enabled(spark: SparkSession) -> bool:
    return spark.conf.get("spark.sql.catalogImplementation", "in-memory") == "hive"


def job_database(spark: SparkSession) -> str:
    """A catalog database owned by this application, stored in the scratch area.

    Managed tables created by jobs go here, so a new application never meets
    folders left behind by an earlier one, while reruns inside one application
    see (and overwrite) their own tables.
    """
    app = re.sub(r"[^0-9A-Za-z]", "_", spark.sparkContext.applicationId)
    name = f"quarry_{app}".lower()
    location = f"{checkpoint_root(spark)}/quarry/catalog/{name}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name


def spread(df):
    """Rebalance a table that arrives in fewer partitions than the cluster
    runs tasks (a few large files, say) before iterative or CPU-heavy work.

    A table that already has enough partitions is returned unchanged, so
    this never adds a shuffle to a well-partitioned input.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and return the copy.

    The rows are persisted while the checkpoint is written so the plan runs
    once (a bare checkpoint computes it for the count and again for the
    write); the cached copy is released once the files exist.
    """
    ensure_checkpoint_dir(df.sparkSession)
    held = df.persist()
    try:
        return held.checkpoint(eager=True)
    finally:
        held.unpersist()
