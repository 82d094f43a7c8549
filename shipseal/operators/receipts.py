"""Bundles against receipts: what is still to send, what is published, and whether the receipts hold up."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    isnotnull,
    isnull,
    least,
    lit,
    size,
    struct,
    when,
    zeroifnull,
)

from shipseal.functions import release, strict_json
from shipseal.functions.canonical import canonical_json
from shipseal.functions.values import first_matching_label
from shipseal.operators.joins import lookup
from shipseal.session import ship_package

# A descriptor of this shape is canonical on its face: sorted names, no escapes, integers that a double holds.
_SMALL_INTEGER = r"(?:0|-?[1-9][0-9]{0,14})"
_SIMPLE_DESCRIPTOR_PATTERN = rf'\A\{{"artifact_count":{_SMALL_INTEGER},"bundle_id":"[^"\\\x00-\x1f]*+","total_bytes":{_SMALL_INTEGER}\}}\z'


def _release_columns(token: Column, key_id: str) -> list[Column]:
    return [
        token.alias("request_token"),
        lit(key_id).alias("key_id"),
        release.descriptor().alias("descriptor"),
    ]


def pending(bundles: DataFrame, receipts: DataFrame, key_id: str) -> DataFrame:
    """The named bundles without a receipt, each with its token, key and descriptor. Even a stale receipt counts."""
    unsent = bundles.filter(isnotnull("bundle_id")).join(
        receipts, "bundle_id", "left_anti"
    )
    return unsent.select(
        "bundle_id", *_release_columns(release.request_token("bundle_id"), key_id)
    )


def published(bundles: DataFrame, receipts: DataFrame) -> DataFrame:
    """The receipts of the bundles that are publishable now."""
    return receipts.join(bundles, "bundle_id", "left_semi")


def reissue_revoked_releases(
    bundles: DataFrame, receipts: DataFrame, keys: DataFrame, key_id: str
) -> DataFrame:
    """The live bundles whose receipt names a revoked key, each as a new release.

    The old token would only be replayed, so the new one also names the key.
    """
    revoked = lookup(
        receipts,
        keys.filter(col("status") == release.REVOKED).select("key_id"),
        "key_id",
        "left_semi",
    )
    token = concat(release.request_token("bundle_id"), lit(f"@{key_id}"))
    return bundles.join(revoked, "bundle_id", "left_semi").select(
        "bundle_id", *_release_columns(token, key_id)
    )


def audit_receipts(bundles: DataFrame, receipts: DataFrame, key_id: str) -> DataFrame:
    """Per bundle on either side, whether its receipt has the right token, status, key, totals and canonical form."""
    ship_package(bundles.sparkSession)
    stored = col("descriptor")
    parsed = col("json")
    plain = stored.rlike(_SIMPLE_DESCRIPTOR_PATTERN)
    canonical = plain | (
        stored == canonical_json(when(~plain & parsed.isNotNull(), stored))
    )
    checks = {
        "token_ok": col("request_token") == release.request_token("bundle_id"),
        "status_ok": col("status") == release.PUBLISHED,
        "key_ok": col("key_id") == key_id,
        "content_ok": (size(strict_json.as_map(parsed)) == 3)
        & (strict_json.get_string_member(parsed, "bundle_id") == col("bundle_id"))
        & strict_json.equals_number(
            strict_json.get_member(parsed, "artifact_count"), col("artifact_count")
        )
        & strict_json.equals_number(
            strict_json.get_member(parsed, "total_bytes"), zeroifnull("total_bytes")
        ),
        "canonical_ok": canonical,
    }
    presence = first_matching_label(
        {"NO_RECEIPT": stored.isNull(), "NOT_PUBLISHABLE": isnull("artifact_count")},
        "BOTH",
    )
    paired = bundles.filter(isnotnull("bundle_id")).join(receipts, "bundle_id", "full")
    checked = strict_json.with_parsed_json(paired, "json", stored).select(
        "bundle_id",
        presence.alias("presence"),
        *(
            when(presence == "BOTH", check.eqNullSafe(True)).alias(name)
            for name, check in checks.items()
        ),
    )
    return checked.withColumn("passed", least(*checks).eqNullSafe(True))


def trace_receipts(
    receipts: DataFrame, earlier: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Each receipt, whether it was ``added`` since an ``earlier`` table, and what the ledger has under its token.

    Entries are counted, not assumed to be unique, since this is the evidence that nothing was published twice.
    """
    per_token = ledger.groupBy("request_token").agg(count("*").alias("ledger_entries"))
    ids = (
        ledger.select("request_token", "publication_id")
        .distinct()
        .withColumn("has_id", lit(True))
    )
    marked = receipts.join(
        earlier.select("bundle_id", lit(True).alias("was_there")), "bundle_id", "left"
    )
    return lookup(
        lookup(marked, per_token, "request_token"),
        ids,
        ["request_token", "publication_id"],
    ).select(
        "bundle_id",
        isnull("was_there").alias("added"),
        *(name for name in receipts.columns if name != "bundle_id"),
        zeroifnull("ledger_entries").alias("ledger_entries"),
        isnotnull("has_id").alias("id_matches"),
    )


def reconcile_with_ledger(receipts: DataFrame, ledger: DataFrame) -> DataFrame:
    """One finding per receipt, and one per ledger entry whose token no receipt has.

    This is two one-sided joins, because a full outer join cannot split a token that many receipts share.
    """
    entries = ledger.select(
        "request_token", struct("publication_id", "descriptor", "status").alias("entry")
    )
    findings = {
        "RECEIPT_ONLY": isnull("entry"),
        "ID_DIFFERS": col("publication_id") != col("entry.publication_id"),
        "DESCRIPTOR_DIFFERS": col("descriptor") != col("entry.descriptor"),
        "STATUS_DIFFERS": col("status") != col("entry.status"),
    }
    of_receipts = lookup(receipts, entries, "request_token").select(
        "request_token",
        "bundle_id",
        col("publication_id").alias("receipt_id"),
        col("entry.publication_id").alias("ledger_id"),
        first_matching_label(findings, otherwise="MATCH").alias("finding"),
    )
    unclaimed = ledger.join(
        receipts.select("request_token").distinct(), "request_token", "left_anti"
    ).select(
        "request_token",
        col("publication_id").alias("ledger_id"),
        lit("LEDGER_ONLY").alias("finding"),
    )
    return of_receipts.unionByName(unclaimed, allowMissingColumns=True)
