"""Where jobs keep intermediate and output data.

Jobs cut long lineages with written tables and keep their results
under the shared folder the cluster names in ``spark.checkpoint.dir``. The
library reads that setting and never changes it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder name under the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/ordersmith/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back, so
    later stages neither recompute it nor depend on lost executors' blocks."""
    path = new_run_dir(df.sparkSession, "steps")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
