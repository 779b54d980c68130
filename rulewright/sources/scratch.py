"""Intermediate results, stored in the shared checkpoint directory to survive executor loss."""

import json
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulewright.functions.sql import struct_expr


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it on the SparkContext if needed.

    `spark.checkpoint.dir` takes precedence. Only local sessions fall back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="rulewright-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/rulewright/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame, computing it once and truncating its lineage for reuse downstream."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and collect small SQL aggregates as observed metrics, without an extra job."""
    metrics_json = F.to_json(
        F.expr(struct_expr(**aggregates)), {"ignoreNullFields": "false"}
    )
    observed = df.observe("aggregates", metrics_json.alias("values"))
    materialized = materialize(observed)
    # Avoid `Observation`: it waits for a listener event, which a busy application can drop.
    return materialized, json.loads(
        observed._jdf.queryExecution()
        .observedMetrics()
        .apply("aggregates")
        .getString(0)
    )


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet, which provides compression and column pruning.

    Iterative self-joins also need this. A checkpoint inherits its plan's size estimate, which
    each iteration squares until the estimate itself exhausts memory.
    """
    path = new_scratch_path(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
