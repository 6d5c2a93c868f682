"""Where jobs keep checkpoints, intermediate tables and results.

All locations come from the session, so that a cluster points them at shared storage:

* checkpoints and intermediate tables: ``spark.checkpoint.dir``, or the context's checkpoint folder;
* written results: ``spark.skyroute.outputDir``, else ``<checkpoint folder>/output``.

A session on one machine that names no checkpoint folder gets a temporary one. On a cluster that
would hide files from the other machines, so there the setting is required.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "spark.skyroute.outputDir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session."""
    context = spark.sparkContext
    named = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not named:
        if not re.fullmatch(r"local(\[[^\]]*\])?", context.master):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that the driver and all executors share; "
                f"jobs on {context.master} keep checkpoints and intermediate tables there"
            )
        named = tempfile.mkdtemp(prefix="skyroute-")
        context.setCheckpointDir(named)
    return named.rstrip("/")


def output_dir(spark: SparkSession, *parts: str) -> str:
    """Folder for a job's written tables."""
    base = spark.conf.get(OUTPUT_DIR_KEY, None) or f"{checkpoint_dir(spark)}/output"
    return "/".join([base.rstrip("/"), *parts])


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A folder of its own for one call of a job, so that results of several calls stay readable."""
    return output_dir(spark, job, uuid.uuid4().hex)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Register the session's checkpoint folder with the context so ``checkpoint()`` can use it."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir(spark))


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder name for one intermediate table, never used before."""
    return f"{checkpoint_dir(spark)}/scratch/{name}-{uuid.uuid4().hex}"


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Delete an intermediate table that this run wrote at a ``scratch_path``."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def save_scratch(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Write an intermediate table to shared storage and read it back.

    With ``partition_by``, later filters on that column read only the files they need.

    Later steps start from the files, so a lost executor costs only the work since then.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)
