"""Column helpers for sizes, timestamps and totals, independent of the session time zone and ANSI mode."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    date_from_unix_date,
    explode,
    floor,
    isnull,
    lit,
    octet_length,
    raise_error,
    sha2,
    substring,
    unhex,
    unix_seconds,
    when,
)

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_UTC_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
)
SECONDS_PER_DAY = 86_400


def parse_size(text: Column) -> Column:
    """Parse a 64-bit integer, allowing a sign and surrounding spaces. Invalid input returns null."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("long"))


def parse_time(text: Column) -> Column:
    """Parse a timestamp in the exact format YYYY-MM-DDThh:mm:ssZ. Invalid input returns null."""
    return when(text.rlike(_UTC_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def utc_day(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the UTC month as YYYY-MM."""
    return substring(utc_day(timestamp).cast("string"), 1, 7)


def is_blank(col_name: str) -> Column:
    """Check whether a string column is null or empty. The result is never null."""
    return isnull(col_name) | (col(col_name) == "")


def widen_to_decimal(size: Column) -> Column:
    """Cast a size to decimal(38,0) so that intermediate sums cannot overflow."""
    return size.cast("decimal(38,0)")


def narrow_to_long(total: Column) -> Column:
    """Cast a decimal total to long, failing the job on overflow so that an incorrect total is never signed."""
    overflows = ~total.between(-(2**63), 2**63 - 1)
    return when(overflows, raise_error("Byte total overflows 64 bits")).otherwise(
        total.cast("long")
    )


def sum_bytes(size: Column) -> Column:
    """Aggregate sizes into an exact sum regardless of row order, or null if all sizes are null."""
    return narrow_to_long(F.sum(widen_to_decimal(size)))


def row_digest(*col_names: str) -> Column:
    """Hash the given columns with SHA-256. Values are length-prefixed so distinct rows never share a hash input."""
    values = [col(col_name).cast("string") for col_name in col_names]
    lengths = [
        coalesce(octet_length(value), lit(-1)).cast("string") for value in values
    ]
    return unhex(sha2(concat_ws(",", *lengths, *values), 256))


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the first label whose condition is true, or ``otherwise`` if none match."""
    (label, condition), *rest = conditions.items()
    case_expr = when(condition, label)
    for label, condition in rest:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return all labels whose conditions are true as a comma-separated string."""
    return concat_ws(
        ",", *(when(condition, label) for label, condition in conditions.items())
    )


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator expression for use in ``withColumn``.

    Catalyst inlines ordinary expressions into every filter that references them. A generator acts as an
    optimization barrier, so an expensive parse is evaluated only once per row.
    """
    return explode(array(value))
