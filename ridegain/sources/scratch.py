"""Stage intermediate tables in the cluster's shared checkpoint directory."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from ridegain.errors import RideGainError
from ridegain.session import is_local
from ridegain.sources.files import Location

CHECKPOINT_DIR = "spark.checkpoint.dir"
# Spark's default codec compresses ID and timestamp columns poorly.
HIGH_COMPRESSION_CODEC = "zstd"


def _shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the system temp directory in local mode only."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RideGainError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a shared scratch directory that is deleted when the application exits."""
    scratch_dir = Location(
        spark, f"{_shared_folder(spark)}/ridegain-{purpose}-{uuid.uuid4().hex}"
    )
    scratch_dir.make_temporary_folder()
    return scratch_dir.path


def stage(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Materialize a DataFrame as a Parquet table for reuse by downstream steps.

    Unlike cached blocks, the table survives executor loss. Readers also get column pruning and
    accurate size statistics for choosing a join strategy.
    """
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark, name)}/rows"
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)
