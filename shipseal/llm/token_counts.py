"""Count the tokens of each document in flat token files that have no index.

Each file contains only little-endian token ids, with a separator after each document. Files are split into blocks
that are scanned for separators independently, so even a single large file is processed in parallel. A prefix scan over
one summary row per block then gives each block the number of preceding documents and the end offset of the last one.

Documents never span files. Ids after a file's last separator form a document with ``terminated`` set to false, and
consecutive separators produce an empty document. Empty files and rows with a null path or length are skipped. The
listing is deduplicated by path, and its other columns are ignored. The job fails if a file's length is not a multiple
of the id size or the file is shorter than listed, since its counts would be wrong.
"""

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_zip,
    col,
    concat,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    size,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shipseal.llm.prefix_scan import exclusive_prefix_scan
from shipseal.scratch import materialize
from shipseal.session import ship_package, get_parallelism

_BLOCK_SCAN_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "block": pa.int64(),
        "ends": pa.list_(pa.int64()),
        "open_end": pa.int64(),
    }
)


def list_token_files(
    spark: SparkSession, directory: str, pattern: str = "*.bin"
) -> DataFrame:
    """Recursively list the ``path`` and ``length`` of matching files in ``directory`` without reading their content.

    Spark treats names that start with ``_`` or ``.`` as hidden files and skips them.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return reader.load(directory).select("path", "length")


def locate(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path to an Arrow filesystem and path, since Spark cannot read a byte range of a binary file."""
    return FileSystem.from_uri(
        path
        if path.startswith("/")
        else quote(path.replace("s3a://", "s3://", 1), safe=":/@")
    )


def _find_document_ends(
    blocks: DataFrame, separator: int, id_bytes: int, block_size: int
) -> DataFrame:
    """Return the document end offsets in each block. ``open_end`` is the end of an unterminated document, if any."""

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            block_start, (filesystem, path) = block["block"] * block_size, locate(
                block["path"]
            )
            remaining_bytes = block["length"] - block_start * id_bytes
            with filesystem.open_input_file(path) as file:
                data = file.read_at(
                    min(remaining_bytes, block_size * id_bytes), block_start * id_bytes
                )
            if remaining_bytes % id_bytes or len(data) < min(
                remaining_bytes, block_size * id_bytes
            ):
                raise ValueError(
                    f"{block['path']} does not hold {block['length']} bytes of whole ids."
                )
            ids = np.frombuffer(data, f"<u{id_bytes}")
            is_doc_end = ids == separator
            unterminated_end = (
                block_start + len(ids)
                if len(data) == remaining_bytes and not is_doc_end[-1]
                else None
            )
            is_doc_end[-1] |= unterminated_end is not None
            values = (
                block["path"],
                block["block"],
                block_start + 1 + np.flatnonzero(is_doc_end),
                unterminated_end,
            )
            yield pa.record_batch(
                [[value] for value in values], schema=_BLOCK_SCAN_SCHEMA
            )

    return blocks.mapInArrow(scan_blocks, from_arrow_schema(_BLOCK_SCAN_SCHEMA))


def count_tokens(
    files: DataFrame, separator: int, id_bytes: int = 2, block_size: int = 1 << 21
) -> DataFrame:
    """Count the tokens per document in ``files`` (path, length in bytes), scanning ``block_size`` ids at a time.

    Returns one row per document with ``path``, ``number`` (0-based index in the file), ``start`` (token offset),
    ``n_tokens`` (excluding the separator) and ``terminated`` (whether it ends with a separator).
    """
    if id_bytes not in (2, 4) or not 0 <= separator < 256**id_bytes or block_size < 1:
        raise ValueError(
            "Ids have 2 or 4 bytes, the separator must be one of them, and a block holds at least one."
        )
    ship_package(files.sparkSession)
    file_sizes = (
        files.where("path is not null and length > 0")
        .groupBy("path")
        .agg(F.max("length").alias("length"))
    )
    block_ids = sequence(lit(0), expr(f"(length - 1) div {block_size * id_bytes}"))
    blocks = file_sizes.withColumn("block", explode(block_ids)).repartition(
        get_parallelism(files.sparkSession), "path", "block"
    )
    doc_ends = materialize(
        _find_document_ends(blocks, separator, id_bytes, block_size).where(
            size("ends") > 0
        )
    )

    summaries = doc_ends.select(
        "path",
        "block",
        size("ends").alias("closed"),
        array_max("ends").alias("last_end"),
    )
    block_offsets = exclusive_prefix_scan(
        summaries,
        ["path"],
        "block",
        {"closed_before": "closed"},
        {"end_before": "last_end"},
    )
    starts = concat(array("end_before"), F.slice("ends", 1, col("closed") - 1))
    doc_bounds = doc_ends.join(block_offsets, ["path", "block"]).withColumn(
        "starts", starts
    )
    spans = doc_bounds.select(
        "path", "closed_before", "open_end", posexplode(arrays_zip("starts", "ends"))
    )
    terminated = ~col("col.ends").eqNullSafe(col("open_end"))
    return spans.select(
        "path",
        (col("closed_before") + col("pos")).alias("number"),
        col("col.starts").alias("start"),
        (col("col.ends") - col("col.starts") - terminated.cast("long")).alias(
            "n_tokens"
        ),
        terminated.alias("terminated"),
    )
