"""Scratch space on shared cluster storage, so intermediate data survives executor loss."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from paintflow.sources.files import Folder


def scratch_folder(spark: SparkSession) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts until the application ends.

    Only a session on a single machine may leave that setting out.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="paintflow-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Folder(spark, checkpoint_dir).make_temporary("paintflow")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to temporary Parquet files and return a DataFrame that reads them.

    This truncates the lineage, enables column pruning in later scans, and gives the optimizer
    accurate size statistics for joins.
    """
    path = f"{scratch_folder(df.sparkSession)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
