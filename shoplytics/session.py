"""Where jobs write."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

OUTPUT_DIR_CONF = "spark.shoplytics.outputDir"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return spark.sparkContext.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Root folder for job outputs: `spark.shoplytics.outputDir`, else under the checkpoint dir."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    cp = checkpoint_dir(spark)
    if not cp:
        raise RuntimeError(
            f"set {OUTPUT_DIR_CONF} or spark.checkpoint.dir to a shared folder for job outputs"
        )
    return cp.rstrip("/") + "/shoplytics"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job`; runs never overwrite each other."""
    stamp = time.strftime("%Y%m%d-%H%M%S", time.gmtime())
    return f"{output_root(spark)}/{job}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def stored(df: DataFrame, job: str, schema: StructType | None = None) -> DataFrame:
    """`df` written to a fresh folder and read back.

    What follows no longer depends on how `df` was computed: its rows are fixed even where the
    plan samples or numbers them, and a lost executor costs no recomputation. `schema` reads columns
    as another type with the same stored layout.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(schema or df.schema).parquet(path)
