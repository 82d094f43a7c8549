"""Read folders of documents as rows of ``file_name`` and ``content``.

Files are found recursively and named by relative path. A folder of versioned exports resolves to the latest export.
"""

import re
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    least,
    lit,
    monotonically_increasing_id,
    replace,
    size,
    split,
    url_decode,
)

from shipseal import schemas, storage
from shipseal.sources import commits

HIDDEN_NAME = "HIDDEN_NAME"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
# Names that Spark's readers skip, and the subset that Spark and this library use as markers.
_HIDDEN_FILE_GLOB = "{[_.]*,*._COPYING_}"
_MARKER_FILE_PATTERN = re.compile(
    r"_SUCCESS|_COMMITTED|_claim|_temporary|_spark_metadata|\..*\.crc"
)


def _resolve_data_path(spark: SparkSession, folder: str) -> str:
    return (
        commits.get_latest_path(spark, folder)
        if commits.has_commits(spark, folder)
        else storage.qualify_path(spark, folder)
    )


def _relative_path(folder: str, uri: Column) -> Column:
    """Return a file's path relative to ``folder``, or its basename if ``folder`` is the file itself."""
    segments = split(url_decode(replace(uri, lit("+"), lit("%2B"))), "/+")
    start = least(lit(len(re.split("/+", folder)) + 1), size(segments))
    return array_join(F.slice(segments, start, size(segments)), "/").alias("file_name")


def _decode_files(files: DataFrame, folder: str) -> DataFrame:
    return files.select(
        _relative_path(folder, col("_metadata.file_path")),
        col("content").cast("string"),
    )


def _read_non_empty_files(spark: SparkSession, folder: str) -> DataFrame:
    return _decode_files(
        spark.read.load(
            folder, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True
        ),
        folder,
    )


def list_empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the zero-byte files, which Spark lists but never reads. The file listing stays in the JVM."""
    folder = _resolve_data_path(spark, folder)
    non_empty_files = _read_non_empty_files(spark, folder)
    listed_files = storage.input_files(non_empty_files).select(
        _relative_path(folder, col("uri"))
    )
    return listed_files.join(non_empty_files, "file_name", "left_anti").withColumn(
        "content", lit("")
    )


def read_files(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """Return one row per non-hidden file in a folder. A DataFrame with this schema is passed through."""
    if isinstance(source, DataFrame):
        return source.select("file_name", "content")
    folder = _resolve_data_path(spark, source)
    return _read_non_empty_files(spark, folder).union(list_empty_files(spark, folder))


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's files as one row per ``line``, letting Spark split files across tasks.

    A file's line order is given by ``block``, then by the unique ``row``. Materialize the result before relying on it.
    """
    folder = _resolve_data_path(spark, folder)
    return spark.read.text(folder, lineSep="\n", recursiveFileLookup=True).select(
        _relative_path(folder, col("_metadata.file_path")),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("row"),
        col("value").alias("line"),
    )


def stream_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream files as they arrive in a folder, excluding empty and hidden files."""
    file_stream = spark.readStream.load(
        folder, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True
    )
    return _decode_files(file_stream, storage.qualify_path(spark, folder))


def _is_hidden(name: str) -> bool:
    return (
        name.startswith(".")
        or name.endswith("._COPYING_")
        or (name.startswith("_") and "=" not in name)
    )


def list_hidden_files(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """Return a rejected-file row for each file or subfolder that Spark skips because of its name."""
    hidden_paths = []
    if isinstance(source, str):
        folder = _resolve_data_path(spark, source)
        for depth in count(1):
            parent_glob = folder + "/*" * (depth - 1)
            if not storage.matches_any(spark, f"{parent_glob}/*"):
                break
            for path in storage.glob_paths(spark, f"{parent_glob}/{_HIDDEN_FILE_GLOB}"):
                *ancestors, name = path.split("/")[-depth:]
                if (
                    _is_hidden(name)
                    and not _MARKER_FILE_PATTERN.fullmatch(name)
                    and not any(map(_is_hidden, ancestors))
                ):
                    hidden_paths.append("/".join([*ancestors, name]))
        if depth == 1 and _is_hidden(basename := folder.rpartition("/")[2]):
            hidden_paths.append(basename)
    return spark.createDataFrame(
        [(name, HIDDEN_NAME) for name in hidden_paths], schemas.REJECTED_FILES
    ).limit(len(hidden_paths))
