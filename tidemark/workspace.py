"""Shared working folders for jobs that write files.

Jobs that write (stages, versioned tables, file copies) put their output under
the folder a cluster names in ``spark.checkpoint.dir``: it is shared by every
executor, unlike a machine-local temporary folder.  Only when the setting is
absent and Spark runs in local mode do we create a local folder and register it
as the checkpoint folder, so single-machine runs and tests work unchanged.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for intermediate and output files."""
    root = spark.conf.get(_CONF_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {_CONF_KEY} to a folder shared by all executors before running jobs that write"
        )
    root = tempfile.mkdtemp(prefix="tidemark-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set(_CONF_KEY, root)
    return root


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the shared root, unique per call."""
    return f"{shared_root(spark)}/tidemark/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: cuts lineage, survives lost executors and makes its size known."""
    folder = new_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
