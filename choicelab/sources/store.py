"""Where jobs write their tables, and how they cut lineage.

Jobs write side tables (outcome logs, approval queues, audit trails,
quarantines) under one output root. The root comes, in order, from the
``choicelab.output.dir`` setting or from the cluster's shared
``spark.checkpoint.dir``. Only a local-mode session with neither set gets a
fresh scratch folder, so tests can run without configuration; on a cluster
an unset root is an error rather than a machine-local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "choicelab.output.dir"


def _checkpoint_dir(spark: SparkSession) -> str | None:
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    return conf_dir or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a scratch one only in local mode."""
    existing = _checkpoint_dir(spark)
    if existing:
        return existing
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    scratch = tempfile.mkdtemp(prefix="choicelab-ckpt-")
    spark.sparkContext.setCheckpointDir(scratch)
    return _checkpoint_dir(spark) or scratch


def output_root(spark: SparkSession) -> str:
    """Root folder for the tables jobs write."""
    configured = spark.conf.get(OUTPUT_CONF, None)
    if configured:
        return configured.rstrip("/")
    return ensure_checkpoint_dir(spark).rstrip("/") + "/choicelab-tables"


def new_job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one job invocation under the output root."""
    return f"{output_root(spark)}/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new ``path`` and read it back, cutting lineage.

    A written table survives the loss of executors, unlike cached blocks,
    and later stages of the job re-read it instead of recomputing it. The
    path must not exist yet: nothing already stored is replaced.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by \
        else df.sparkSession.read.parquet(path).select(*df.columns)


def append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append ``df`` to the Parquet table at ``path``."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_if_exists(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a written table, or an empty frame of ``schema`` when nothing is there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise
