"""File utilities built on the Hadoop FileSystem API, so they work on any file system Spark can read."""

import os
from contextlib import suppress

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

_NO_PATH = "\0\0"


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, including its scheme."""
    filesystem, hadoop_path = locate(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = locate(spark, path)
    return filesystem.exists(hadoop_path)


def _to_scala_seq(spark: SparkSession, array: JavaObject) -> JavaObject:
    return getattr(spark._jvm, "scala.Predef").genericWrapArray(array).toList()


def _get_sorted_paths(spark: SparkSession, statuses: JavaObject | None) -> list[str]:
    """Return the sorted paths of a FileStatus array, fetched as one string to avoid a Py4J call per path."""
    if not statuses:
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    return sorted(_to_scala_seq(spark, paths).mkString(_NO_PATH).split(_NO_PATH))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """List a folder's child paths sorted by name. A missing path gives an empty list; a file gives its own path."""
    filesystem, hadoop_path = locate(spark, path)
    return (
        _get_sorted_paths(spark, filesystem.listStatus(hadoop_path))
        if filesystem.exists(hadoop_path)
        else []
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    filesystem, hadoop_path = locate(spark, pattern)
    return _get_sorted_paths(spark, filesystem.globStatus(hadoop_path))


def matches_any(spark: SparkSession, pattern: str) -> bool:
    filesystem, hadoop_path = locate(spark, pattern)
    return bool(filesystem.globStatus(hadoop_path))


def input_files(df: DataFrame) -> DataFrame:
    """Return ``df.inputFiles()`` as a DataFrame with a ``uri`` column, without transferring the paths to Python."""
    spark = df.sparkSession
    uris = _to_scala_seq(spark, df._jdf.inputFiles())
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    ).toDF("uri")


def read_bytes(spark: SparkSession, path: str) -> bytes:
    filesystem, hadoop_path = locate(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write ``data`` to a new file, failing if it already exists."""
    filesystem, hadoop_path = locate(spark, path)
    stream = filesystem.create(hadoop_path, False)
    try:
        stream.write(data)
    finally:
        stream.close()


def create_if_absent(spark: SparkSession, path: str, data: bytes, draft: str) -> bool:
    """Atomically create ``path`` via the staging file ``draft``, and return whether it contains ``data``.

    The first writer wins, provided rename never overwrites. A local rename does, so a hard link is used there instead.
    """
    write_bytes(spark, draft, data)
    (filesystem, target_path), (_, source_path) = locate(spark, path), locate(
        spark, draft
    )
    filesystem.mkdirs(target_path.getParent())
    if filesystem.getUri().getScheme() == "file":
        with suppress(FileExistsError):
            os.link(source_path.toUri().getPath(), target_path.toUri().getPath())
    elif not filesystem.exists(target_path):
        filesystem.rename(source_path, target_path)
    return read_bytes(spark, path) == data


def delete_own_folder(spark: SparkSession, own_path: str) -> None:
    """Recursively delete a folder. Use only on a folder the caller has just created and named itself."""
    filesystem, hadoop_path = locate(spark, own_path)
    filesystem.delete(hadoop_path, True)


def make_private_folder(spark: SparkSession, path: str) -> None:
    """Create a folder with owner-only permissions."""
    filesystem, hadoop_path = locate(spark, path)
    filesystem.mkdirs(
        hadoop_path, spark._jvm.org.apache.hadoop.fs.permission.FsPermission("700")
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if ``target`` already exists."""
    filesystem, source_path = locate(spark, source)
    _, target_path = locate(spark, target)
    filesystem.mkdirs(target_path.getParent())
    if filesystem.exists(target_path) or not filesystem.rename(
        source_path, target_path
    ):
        raise OSError(f"Cannot move {source} to {target}")
