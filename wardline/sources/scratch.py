"""Scratch storage for intermediate results, in a shared folder that survives executor loss."""

import atexit
import posixpath
import shutil
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from wardline.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_folder_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    conf_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    with _folder_lock:
        current_dir = sc.getCheckpointDir()
        if current_dir is None or (
            conf_dir
            and posixpath.dirname(current_dir) != files.qualify_path(spark, conf_dir)
        ):
            sc.setCheckpointDir(conf_dir or _create_temp_folder(sc.master))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage with a reliable checkpoint."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def as_parquet(rows: DataFrame, purpose: str, *partition_by: str) -> DataFrame:
    """Materialize a DataFrame as Parquet so later reads can prune columns and partitions."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, purpose)
    rows.write.partitionBy(*partition_by).parquet(path)
    return (
        spark.read.schema(rows.schema)
        .parquet(path)
        .select([f"`{c}`" for c in rows.columns])
    )


def _create_temp_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="wardline-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
