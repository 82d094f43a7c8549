"""Read and validate manifest exports in CSV format (RFC 4180)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_and,
    bool_or,
    col,
    concat,
    exists,
    explode_outer,
    get,
    inline,
    is_valid_utf8,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    min_by,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from shipseal.functions.values import evaluate_once, first_matching_label
from shipseal.operators.joins import lookup
from shipseal.schemas import MANIFEST_COLUMNS
from shipseal.scratch import materialize
from shipseal.sources.files import list_empty_files, read_lines

# Possessive quantifiers keep matching linear in file size. An escaped quote ("") matches as two adjacent quoted segments.
_QUOTED_FIELD = r'(?:"[^"]*+")++'
_FIELD = rf'(?:{_QUOTED_FIELD}|(?:[^",\r\n]++|\r(?!\n))*+)'
_WELL_FORMED_CSV = rf"\A{_FIELD}(?:(?:,|\r?\n){_FIELD})*+\z"
_NON_EMPTY_LINE = rf'(?:{_QUOTED_FIELD}|[^"\r\n]++|\r(?!\n))++'
_FIELD_AND_COMMA = rf"({_QUOTED_FIELD}|[^,]*+),"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def _split_fields(line: Column) -> Column:
    quote_aware_fields = regexp_extract_all(
        concat(line, lit(",")), lit(_FIELD_AND_COMMA), 1
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ",", -1))


def _unquote_field(field: Column) -> Column:
    """Unquote and unescape a CSV field, returning null if it is empty."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _is_misquoted(text: Column) -> Column:
    return text.contains('"') & ~text.rlike(_WELL_FORMED_CSV)


def _is_bad_header(header: Column) -> Column:
    return sort_array(
        F.filter(header, lambda name: name.isin(*MANIFEST_COLUMNS))
    ) != lit(sorted(MANIFEST_COLUMNS))


def _header_positions(header: Column) -> Column:
    return array(
        *(array_position(header, name).cast("int") - 1 for name in MANIFEST_COLUMNS)
    ).alias("positions")


def _map_fields_to_columns() -> list[Column]:
    """Map a record's ``fields`` to the manifest columns using the ``positions`` from its file's header."""
    return [
        _unquote_field(get("fields", col("positions")[i])).alias(name)
        for i, name in enumerate(MANIFEST_COLUMNS)
    ]


def parse_exports(files_df: DataFrame) -> DataFrame:
    """Parse CSV files from a batch or streaming DataFrame with ``file_name`` and ``content`` columns.

    A valid file yields one row of strings per record. An invalid file yields a single row with a ``reason`` and is
    rejected entirely, since a truncated export would silently understate totals. Spark's CSV reader can neither
    reject whole files nor map each file's columns by its own header.
    """
    content, text, lines, header = (
        col(name) for name in ("content", "text", "lines", "header")
    )
    without_bom = when(
        content.startswith(_BYTE_ORDER_MARK), substr(content, lit(2))
    ).otherwise(content)
    reason = first_matching_label(
        {
            "MISSING": text.isNull(),
            "NOT_UTF8": ~is_valid_utf8(text),
            "BROKEN_QUOTING": _is_misquoted(text),
            "EMPTY": size(lines) == 0,
            "BAD_HEADER": _is_bad_header(header),
            "RAGGED_RECORD": exists(lines, lambda fields: size(fields) != size(header)),
        }
    )
    data_lines = when(isnull("reason"), F.slice(lines, 2, size(lines)))
    return (
        files_df.select("file_name", without_bom.alias("text"))
        .withColumn(
            "lines",
            evaluate_once(
                transform(
                    regexp_extract_all(text, lit(_NON_EMPTY_LINE), 0), _split_fields
                )
            ),
        )
        .withColumn("header", evaluate_once(transform(get(lines, 0), _unquote_field)))
        .select(
            "file_name",
            "lines",
            inline(array(struct(reason.alias("reason"), _header_positions(header)))),
        )
        .select(
            "file_name",
            "reason",
            "positions",
            explode_outer(data_lines).alias("fields"),
        )
        .filter(isnotnull("reason") | isnotnull("fields"))
        .select("file_name", *_map_fields_to_columns(), "reason")
    )


def parse_large_exports(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Return the accepted rows and rejected files for a folder whose files may each be too large for one task.

    Applies the same validation as ``parse_exports``, but does not support multiline records. The first pass validates
    every line of each file, and the second parses rows from the valid files only.
    """
    line = col("line")
    is_non_empty = col("line") != ""
    without_cr = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    lines_df = materialize(read_lines(spark, folder).withColumn("line", without_cr))
    field_count = when(is_non_empty, size(_split_fields(line)))
    block_stats_df = lines_df.groupBy("file_name", "block").agg(
        F.min(when(is_non_empty, col("row"))).alias("row"),
        bool_and(is_valid_utf8(line)).alias("valid"),
        bool_or(_is_misquoted(line)).alias("misquoted"),
        F.min(field_count).alias("narrowest"),
        F.max(field_count).alias("widest"),
    )
    file_stats_df = block_stats_df.groupBy("file_name").agg(
        min_by("row", when(isnotnull("row"), col("block"))).alias("header_row"),
        bool_and("valid").alias("valid"),
        bool_or("misquoted").alias("misquoted"),
        (F.min("narrowest") != F.max("widest")).alias("ragged"),
    )
    file_stats_df = materialize(file_stats_df)
    header = transform(_split_fields(line), _unquote_field)
    headers_df = lines_df.select(col("row").alias("header_row"), line).join(
        file_stats_df, "header_row", "left_semi"
    )
    rejection_rules = {
        "NOT_UTF8": ~col("valid"),
        "BROKEN_QUOTING": col("misquoted"),
        "EMPTY": isnull("header_row"),
        "BAD_HEADER": _is_bad_header(header),
        "RAGGED_RECORD": col("ragged"),
    }
    validated_df = file_stats_df.join(headers_df, "header_row", "left").withColumn(
        "reason", first_matching_label(rejection_rules)
    )
    files_df = materialize(
        validated_df.select(
            "file_name", "header_row", "reason", _header_positions(header)
        )
    )
    records_df = lookup(
        lines_df.filter(is_non_empty),
        filter_accepted_rows(files_df),
        "file_name",
        "inner",
    ).filter("row != header_row")
    accepted_df = records_df.withColumn(
        "fields", evaluate_once(_split_fields(line))
    ).select("file_name", *_map_fields_to_columns())
    return accepted_df, rejected_files(files_df).union(
        rejected_files(parse_exports(list_empty_files(spark, folder)))
    )


def filter_accepted_rows(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(isnull("reason")).drop("reason")


def rejected_files(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(isnotnull("reason")).select("file_name", "reason")


def read_large_manifest(
    spark: SparkSession, path: str, **csv_options: str | bool
) -> DataFrame:
    """Read CSV files with a common header, letting Spark split those too large for one task.

    Columns are selected by name and read as strings. A malformed record or mismatched header fails the job.
    ``csv_options`` takes Spark's CSV options, such as ``sep``, or ``multiLine`` for quoted line breaks.
    """
    options = {
        "header": True,
        "escape": '"',
        "mode": "FAILFAST",
        "enforceSchema": False,
        **csv_options,
    }
    return spark.read.options(**options).csv(path).select(*MANIFEST_COLUMNS)
