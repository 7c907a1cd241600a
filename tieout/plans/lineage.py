"""Checkpointing to shared storage, so that intermediate results survive executor loss."""

import atexit
import shutil
import tempfile

from pyspark.sql import DataFrame, SparkSession

from tieout.settings import SHARED_FOLDER, is_single_machine


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all nodes, and use it as the checkpoint directory if none is set.

    Only a single-machine session may leave both unset, in which case a temporary directory is created.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER, None) or sc.getCheckpointDir()
    if folder is None:
        if not is_single_machine(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tieout-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def checkpoint_to_storage(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, truncating its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()
