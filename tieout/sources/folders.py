"""Directory utilities for any Hadoop-compatible file system, using the session's Hadoop configuration."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tieout.plans.lineage import get_shared_folder

# Write option that makes Spark add a ``_SUCCESS`` marker to the output directory when the write commits.
SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its file system scheme."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching ``pattern``, or an empty list if its directory does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, pattern)
    matches = file_system.globStatus(hadoop_path) or ()
    return [matches[i].getPath().toString() for i in range(len(matches))]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of all files under ``path``."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def get_first_input_file(df: DataFrame) -> str | None:
    """Return one input file of ``df``, if any, without copying the full file list out of the JVM."""
    files = df._jdf.inputFiles()
    return unquote(files[0]) if len(files) else None


def read_parquet_columns(spark: SparkSession, file: str) -> list[str]:
    """Read column names directly from a Parquet file's footer to avoid triggering a Spark job."""
    input_file_class = getattr(
        spark._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
    )
    input_file = input_file_class.fromPath(
        _get_fs_and_path(spark, file)[1], spark._jsc.hadoopConfiguration()
    )
    with closing(
        getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader").open(
            input_file
        )
    ) as reader:
        schema = reader.getFileMetaData().getSchema()
        return [schema.getFieldName(i) for i in range(schema.getFieldCount())]


def make_folder(spark: SparkSession, path: str) -> str:
    """Create the directory and any missing parents, and return ``path``."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.mkdirs(hadoop_path)
    return path


@contextmanager
def passing_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a temporary directory whose path starts with ``prefix``, and delete it recursively on exit."""
    path = make_folder(spark, f"{prefix}{uuid.uuid4().hex}")
    try:
        yield path
    finally:
        file_system, hadoop_path = _get_fs_and_path(spark, path)
        file_system.delete(hadoop_path, True)


def move(spark: SparkSession, path: str, target: str) -> None:
    """Rename ``path`` to ``target`` on the same file system."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if not file_system.rename(hadoop_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"cannot move {path} to {target}")


def make_temp_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory on shared storage that is deleted when the application exits."""
    path = make_folder(
        spark,
        f"{get_shared_folder(spark).rstrip('/')}/tieout-{purpose}-{uuid.uuid4().hex}",
    )
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.deleteOnExit(hadoop_path)
    return path


def writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that creates a ``_SUCCESS`` marker even if markers are disabled on the cluster."""
    return df.write.option(SUCCESS_MARKER_OPTION, "true")
