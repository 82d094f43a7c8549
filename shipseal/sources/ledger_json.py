"""Read and write JSON ledger documents, which map publication ids to records and request tokens to publication ids."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count_if,
    equal_null,
    explode,
    forall,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    map_values,
    parse_json,
    pmod,
    sort_array,
    struct,
    transform_values,
    when,
    xxhash64,
    zeroifnull,
)

from shipseal.functions import strict_json
from shipseal.functions.values import evaluate_once, first_matching_label
from shipseal.scratch import materialize
from shipseal.session import get_parallelism
from shipseal.sources import commits
from shipseal.sources.files import read_files

# JSON field names of a document and its records.
RECORD_MAP = "publications"
TOKEN_MAP = "tokenIndex"
RECORD_FIELDS = ("publication_id", "request_token", "status", "descriptor")

MISSING = "MISSING"
CORRUPT = "CORRUPT"
READABLE = "READABLE"


def _parse_record(value: Column) -> Column:
    """Return a struct of the record's string fields, or null if it is not a JSON object."""
    fields = (strict_json.get_string_member(value, name) for name in RECORD_FIELDS)
    return when(strict_json.is_object(value), struct(*fields))


def parse_documents(files: DataFrame) -> DataFrame:
    """Return one row per file with its ``state`` and, if READABLE, its ``records`` and ``index`` maps.

    A missing or null map is treated as empty. A file is CORRUPT if its root, a map or a record is not a JSON object.
    """

    def parse_map(name: str) -> Column:
        value = strict_json.get_member("document", name)
        return strict_json.as_map(
            when(strict_json.is_absent(value), parse_json(lit("{}"))).otherwise(value)
        )

    maps = struct(
        transform_values(
            parse_map(RECORD_MAP), lambda _, value: _parse_record(value)
        ).alias("records"),
        transform_values(
            parse_map(TOKEN_MAP), lambda _, value: strict_json.as_string(value)
        ).alias("index"),
    )
    is_valid = isnotnull("maps.index") & forall(
        map_values("maps.records"), lambda record: record.isNotNull()
    )
    state = first_matching_label(
        {MISSING: isnull("content"), READABLE: is_valid}, otherwise=CORRUPT
    )
    return (
        strict_json.with_parsed_json(files, "document", col("content"))
        .withColumn(
            "maps", evaluate_once(when(strict_json.is_object("document"), maps))
        )
        .withColumn("state", evaluate_once(state))
        .withColumn("maps", when(col("state") == READABLE, col("maps")))
        .select("file_name", "state", "maps.records", "maps.index")
    )


def read_documents(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """Parse and materialize a folder or table of documents, so the functions below can reuse the result."""
    return materialize(parse_documents(read_files(spark, source)))


def get_corrupt_files(documents: DataFrame) -> DataFrame:
    return documents.filter(col("state") == CORRUPT).select(
        "file_name", col("state").alias("reason")
    )


def explode_records(documents: DataFrame) -> DataFrame:
    """Return one row per record, with its ``file_name`` and ``map_key``."""
    entries = documents.select(
        "file_name", explode("records").alias("map_key", "record")
    )
    return entries.select("file_name", "map_key", "record.*")


def explode_token_index(documents: DataFrame) -> DataFrame:
    """Return one row per token index entry, with the ``indexed_token`` and the ``map_key`` it references."""
    return documents.select(
        "file_name", explode("index").alias("indexed_token", "map_key")
    )


def flatten(documents: DataFrame) -> DataFrame:
    """Return every record, with an ``indexed`` flag showing whether its file's index maps its token to it.

    Uses a join because Spark's map lookups are linear, which would make large documents take quadratic time.
    """
    index = (
        explode_token_index(documents)
        .withColumnRenamed("indexed_token", "request_token")
        .withColumn("found", lit(True))
    )
    joined = explode_records(documents).join(
        index, ["file_name", "map_key", "request_token"], "left"
    )
    return joined.select(
        "file_name", "map_key", *RECORD_FIELDS, isnotnull("found").alias("indexed")
    )


def check_documents(documents: DataFrame) -> DataFrame:
    """Return per-file counts of records, tokens and each type of inconsistency between the two maps."""
    joined = (
        explode_records(documents)
        .withColumn("is_record", lit(True))
        .join(explode_token_index(documents), ["file_name", "map_key"], "full")
    )
    is_record = isnotnull("is_record")
    is_token = isnotnull("indexed_token")
    key_stats = joined.groupBy("file_name", "map_key").agg(
        bool_or(is_record).alias("is_record"),
        F.count("indexed_token").alias("tokens"),
        count_if(col("indexed_token") == col("request_token")).alias("own_tokens"),
        count_if(is_token & ~is_record).alias("dangling"),
        bool_or(is_record & ~equal_null("publication_id", "map_key")).alias("misfiled"),
    )
    counts = {
        "publications": count_if("is_record"),
        "tokens": F.sum("tokens"),
        "dangling_tokens": F.sum("dangling"),
        "crossed_tokens": F.sum(col("tokens") - col("own_tokens") - col("dangling")),
        "unindexed_records": count_if(col("is_record") & (col("own_tokens") == 0)),
        "misfiled_records": count_if("misfiled"),
    }
    file_stats = key_stats.groupBy("file_name").agg(
        *(count.alias(name) for name, count in counts.items())
    )
    count_columns = (
        when(col("state") != CORRUPT, zeroifnull(name)).alias(name) for name in counts
    )
    return documents.join(file_stats, "file_name", "left").select(
        "file_name", "state", *count_columns
    )


def write_documents(
    ledger: DataFrame, folder: str, entries_per_document: int = 2000
) -> str:
    """Write the ledger as a new export in ``folder`` and return the output path.

    Entries are hash-partitioned by their unique token, so document size does not grow with the ledger.
    """
    spark = ledger.sparkSession
    document_count = max(1, math.ceil(ledger.count() / entries_per_document))
    entries = ledger.select(
        pmod(xxhash64("request_token"), lit(document_count)).alias("id"),
        struct(*RECORD_FIELDS).alias("entry"),
    )
    # Add a placeholder row per document so that even an empty ledger produces a valid file. Partition by document id
    # to avoid empty partitions, for which Spark might write an empty file.
    documents = (
        entries.unionByName(spark.range(document_count), allowMissingColumns=True)
        .repartitionById(
            min(document_count, get_parallelism(spark)), col("id").cast("int")
        )
        .groupBy("id")
        .agg(sort_array(collect_list("entry")).alias("entries"))
    )
    nested = documents.select(
        map_from_arrays("entries.publication_id", "entries").alias(RECORD_MAP),
        map_from_arrays("entries.request_token", "entries.publication_id").alias(
            TOKEN_MAP
        ),
    )
    with commits.new_commit(spark, folder) as path:
        nested.write.option("maxRecordsPerFile", 1).json(path)
    return path
