"""Store a corpus as token ids, in compressed planes with a chunk index.

Each task encodes one range partition of the documents into a *shard*: a stream of ids split into fixed-size *chunks*.
A chunk is transposed into byte or bit planes, least significant first, and each plane is one Zstandard frame. The high
planes of token ids vary little, so they compress much better separately. The output folder contains two tables::

    chunks/   shard, offset (in the shard), n_tokens, plane_bits, planes, documents (those that overlap the chunk)
    index/    shard, offset, start (in the corpus), n_tokens, plane_bytes, file

Parquet is only a container for the frames. It lets Spark commit the files, so a lost executor leaves no partial shard
on any file system. The index is written last, so a folder without one is incomplete.

Null or empty text is stored as just the end id, and an empty table produces no chunks. Duplicate rows are kept. Ties in
the sort order are broken by a hash, and nulls sort last. Input columns other than the document id are not stored.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    concat_ws,
    octet_length,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shipseal.llm import arrays
from shipseal.llm.corpus import materialize_lookup_table, text_or_empty, working_space
from shipseal.llm.prefix_scan import exclusive_prefix_scan
from shipseal.llm.tokenizing import Vocabulary
from shipseal.session import ship_package

_DOCUMENT_TYPE = pa.struct(
    {"doc_id": pa.int64(), "offset": pa.int64(), "n_tokens": pa.int64()}
)
_CHUNKS_SCHEMA = pa.schema(
    {
        "offset": pa.int64(),
        "n_tokens": pa.int64(),
        "plane_bits": pa.int32(),
        "planes": pa.list_(pa.binary()),
        "documents": pa.list_(_DOCUMENT_TYPE),
    }
)
_FRAGMENTS_SCHEMA = pa.schema(
    [
        ("shard", pa.int32()),
        *_DOCUMENT_TYPE,
        ("chunk", pa.int64()),
        ("ids", pa.binary()),
    ]
)
_ROW_GROUP_BYTES = 16 << 20


def compress_planes(ids: np.ndarray, plane_bits: int) -> list[bytes]:
    """Compress each 8-bit or 1-bit plane into its own frame, using only as many planes as the largest id needs."""
    shifts = range(0, max(int(ids.max()).bit_length(), 1), plane_bits)
    planes = ((ids >> shift).astype(np.uint8) for shift in shifts)
    compressor = zstandard.ZstdCompressor(write_checksum=True)
    return [
        compressor.compress(plane if plane_bits == 8 else np.packbits(plane & 1))
        for plane in planes
    ]


def decompress_planes(
    planes: Sequence[bytes], plane_bits: int, n_tokens: int
) -> np.ndarray:
    ids = np.zeros(n_tokens, "<u4")
    for index, frame in enumerate(planes):
        plane = np.frombuffer(zstandard.decompress(frame), np.uint8)
        ids |= (
            plane if plane_bits == 8 else np.unpackbits(plane, count=n_tokens)
        ).astype("<u4") << index * plane_bits
    return ids


def _encode_chunks(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Vocabulary,
    end_id: int,
    chunk_size: int,
) -> Iterator[tuple[int, np.ndarray, list[dict]]]:
    """Tokenize one shard and yield the offset, token ids and documents of each chunk."""
    offset = 0
    n_buffered = 0
    parts = []
    documents = []
    for batch in arrays.slice_text_batches(batches):
        flat_ids, doc_offsets = vocabulary.encode(batch["text"], end_id)
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), np.split(flat_ids, doc_offsets[1:-1])
        ):
            document = {
                "doc_id": doc_id,
                "offset": offset + n_buffered,
                "n_tokens": len(ids),
            }
            while len(ids):
                parts.append(ids[: chunk_size - n_buffered])
                documents.append(document)
                ids = ids[chunk_size - n_buffered :]
                n_buffered = n_buffered + len(parts[-1])
                if n_buffered == chunk_size:
                    yield offset, np.concatenate(parts), documents
                    offset = offset + chunk_size
                    n_buffered = 0
                    parts = []
                    documents = []
    if parts:
        yield offset, np.concatenate(parts), documents


def _decode_fragments(chunks_df: DataFrame) -> DataFrame:
    """Decode each chunk into one row per entry in ``documents``, with the ids that fall within that chunk."""

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in range(batch.num_rows):
                (chunk,) = batch.slice(index, 1).to_pylist()
                ids = decompress_planes(
                    chunk["planes"], chunk["plane_bits"], chunk["n_tokens"]
                )
                rows = []
                for document in chunk["documents"]:
                    relative_offset = document["offset"] - chunk["offset"]
                    fragment = ids[
                        max(relative_offset, 0) : relative_offset + document["n_tokens"]
                    ]
                    rows.append(
                        {
                            **document,
                            "shard": chunk["shard"],
                            "chunk": chunk["offset"],
                            "ids": fragment.tobytes(),
                        }
                    )
                yield pa.RecordBatch.from_pylist(rows, _FRAGMENTS_SCHEMA)

    return chunks_df.where(size("documents") > 0).mapInArrow(
        decode_batches, from_arrow_schema(_FRAGMENTS_SCHEMA)
    )


@dataclass(frozen=True)
class TokenFiles:
    """Reader for a folder written by ``write_tokens``."""

    spark: SparkSession
    folder: str

    def chunks(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/chunks")

    def index(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/index")

    def documents(self) -> DataFrame:
        """Return ``doc_id``, the corpus offset ``start``, ``n_tokens`` and ``ids`` packed as little-endian uint32.

        Only documents that span a chunk boundary are shuffled for reassembly.
        """

        def is_within_chunk(document: Column) -> Column:
            relative_offset = document["offset"] - col("offset")
            return (relative_offset >= 0) & (
                relative_offset + document["n_tokens"] <= col("n_tokens")
            )

        ship_package(self.spark)
        chunks_df = self.chunks()
        complete_df = _decode_fragments(
            chunks_df.withColumn("documents", F.filter("documents", is_within_chunk))
        ).drop("chunk")
        fragments_df = _decode_fragments(
            chunks_df.withColumn(
                "documents", F.filter("documents", lambda doc: ~is_within_chunk(doc))
            )
        )
        sorted_fragments = sort_array(
            collect_list(struct("chunk", col("ids").cast("string").alias("ids")))
        )["ids"]
        merged_ids = concat_ws("", sorted_fragments).cast("binary").alias("ids")
        docs_df = complete_df.unionByName(
            fragments_df.groupBy("shard", *_DOCUMENT_TYPE.names).agg(merged_ids)
        )
        shard_offsets_df = materialize_lookup_table(
            self.index().where("offset = 0").select("shard", "start")
        )
        start = (col("start") + col("offset")).alias("start")
        return docs_df.join(shard_offsets_df, "shard").select(
            "doc_id", start, "n_tokens", "ids"
        )

    def ids_between(self, start: int, stop: int) -> np.ndarray:
        """Return the corpus slice ``[start, stop)``, such as a training sample, reading only overlapping files."""
        overlaps = (col("start") < stop) & (col("start") + col("n_tokens") > start)
        parts = [np.empty(0, "<u4")]
        for entry in self.index().where(overlaps).orderBy("start").collect():
            chunks_df = self.spark.read.parquet(f"{self.folder}/chunks/{entry.file}")
            chunk = chunks_df.where(
                (col("shard") == entry.shard) & (col("offset") == entry.offset)
            ).first()
            ids = decompress_planes(chunk.planes, chunk.plane_bits, chunk.n_tokens)
            parts.append(ids[max(start - entry.start, 0) : stop - entry.start])
        return np.concatenate(parts)


def _range_partition_docs(docs_df: DataFrame, order: str) -> DataFrame:
    """Range-partition and sort doc_id and text by ascending ``order``. The last key limits skew from duplicates."""
    keyed_df = docs_df.select(
        col(order).alias("rank"),
        col("doc_id").cast("long"),
        text_or_empty().alias("text"),
    )
    keyed_df = keyed_df.withColumns(
        {"variant": xxhash64("doc_id", "text"), "origin": spark_partition_id()}
    )
    sort_keys = asc_nulls_last("rank"), "variant", "origin"
    return (
        keyed_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )


def _build_document_index(chunks_df: DataFrame) -> DataFrame:
    shard_sizes_df = chunks_df.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    shard_offsets_df = materialize_lookup_table(
        exclusive_prefix_scan(shard_sizes_df, [], "shard", {"before": "size"}).drop(
            "size"
        )
    )
    plane_bytes = transform("planes", lambda plane: octet_length(plane)).alias(
        "plane_bytes"
    )
    metadata_df = chunks_df.select(
        "shard",
        "offset",
        "n_tokens",
        plane_bytes,
        col("_metadata.file_name").alias("file"),
    )
    return (
        metadata_df.join(shard_offsets_df, "shard")
        .withColumn("start", col("before") + col("offset"))
        .drop("before")
    )


def write_tokens(
    docs_df: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    end_id: int,
    order: str = "doc_id",
    chunk_size: int = 1 << 16,
    plane_bits: int = 8,
) -> TokenFiles:
    """Tokenize each document, append ``end_id``, and write the ids to a new ``folder`` in ascending ``order``."""
    if plane_bits not in (1, 8) or chunk_size < 1:
        raise ValueError("Planes have 1 or 8 bits, and a chunk holds at least one id.")

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for offset, ids, documents in _encode_chunks(
            batches, vocabulary, end_id, chunk_size
        ):
            values = (
                offset,
                len(ids),
                plane_bits,
                compress_planes(ids, plane_bits),
                documents,
            )
            yield pa.record_batch([[value] for value in values], schema=_CHUNKS_SCHEMA)

    token_files = TokenFiles(docs_df.sparkSession, folder)
    ship_package(token_files.spark)
    chunks_df = _range_partition_docs(docs_df, order).mapInArrow(
        encode_batches, from_arrow_schema(_CHUNKS_SCHEMA)
    )
    with working_space(token_files.spark):
        writer = chunks_df.withColumn("shard", spark_partition_id()).write.option(
            "parquet.block.size", _ROW_GROUP_BYTES
        )
        writer.parquet(f"{folder}/chunks", compression="none")
        _build_document_index(token_files.chunks()).write.parquet(f"{folder}/index")
    return token_files
