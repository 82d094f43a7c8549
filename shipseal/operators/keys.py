"""Select the current signing key and report what was published under each key."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, zeroifnull

from shipseal.errors import SigningKeyError
from shipseal.functions.release import CURRENT, REVOKED
from shipseal.functions.values import first_matching_label, sum_bytes


def filter_usable_keys(keys: DataFrame) -> DataFrame:
    """Return the keys that are marked current and have complete metadata."""
    return keys.filter(
        (col("status") == CURRENT) & (col("key_id") != "") & (col("algorithm") != "")
    )


def get_current_key(keys: DataFrame) -> Row:
    """Return the current key. Raise unless exactly one is usable, as nothing may be signed or trusted otherwise."""
    usable_keys = filter_usable_keys(keys).orderBy("key_id").take(2)
    if len(usable_keys) != 1:
        raise SigningKeyError(
            f"Expected exactly one usable current key, found {'several' if usable_keys else 'none'}"
        )
    return usable_keys[0]


def compute_revocation_impact(
    keys: DataFrame, receipts: DataFrame, bundles: DataFrame
) -> DataFrame:
    """Compute what revoking each key would affect: its receipt count and the current totals of its live bundles."""
    usage = (
        receipts.join(bundles, "bundle_id", "left")
        .groupBy("key_id")
        .agg(
            count("*").alias("receipts"),
            count("artifact_count").alias("live_bundles"),
            F.sum("artifact_count").alias("live_artifacts"),
            sum_bytes(col("total_bytes")).alias("live_bytes"),
        )
    )
    states = {
        "CURRENT": col("key_id") == get_current_key(keys).key_id,
        "REVOKED": col("status") == REVOKED,
        "INACTIVE": isnotnull("status"),
    }
    return usage.join(keys, "key_id", "full").select(
        "key_id",
        first_matching_label(states, otherwise="UNKNOWN").alias("key_state"),
        *(zeroifnull(name).alias(name) for name in usage.columns[1:]),
    )
