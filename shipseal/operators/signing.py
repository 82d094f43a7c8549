"""Sign descriptors, verify requests and diagnose signature failures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    isnull,
    struct,
    timestamp_seconds,
    when,
)

from shipseal.functions import openssl, release
from shipseal.functions.signatures import (
    certificate_names,
    extract_signer_info,
    signature_verification_error,
    sign_payload,
)
from shipseal.functions.values import first_matching_label
from shipseal.operators.joins import lookup
from shipseal.operators.keys import get_current_key
from shipseal.session import limit_arrow_batch_size, ship_package, get_parallelism
from shipseal.sources.keys import KeyFiles


def repartition_evenly(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition evenly before cryptographic operations, which cost far more per row than the shuffle."""
    return df.repartition(get_parallelism(df.sparkSession), unique_key)


def sign(releases: DataFrame, key_files: KeyFiles) -> DataFrame:
    """Sign each ``descriptor``, adding its ``signature`` and a ``request_body`` that contains both."""
    spark = releases.sparkSession
    key = key_files.read_key(spark)
    certificate = key_files.read_certificate(spark)
    openssl.Signer(
        key, certificate
    )  # Fail fast on an invalid key/certificate pair, even if the input is empty.
    ship_package(spark)
    limit_arrow_batch_size(spark)
    return (
        repartition_evenly(releases, "request_token")
        .withColumn("signature", sign_payload(col("descriptor"), key, certificate))
        .withColumn("request_body", release.request_body())
    )


def verify(
    requests: DataFrame,
    certificate: str,
    only: Column | None = None,
    **extra_columns: Column
) -> DataFrame:
    """Verify each ``signature`` against its ``payload``, adding a ``trusted`` flag and any error in ``detail``.

    Rows that don't match the ``only`` predicate skip verification and are marked untrusted. An invalid signature
    never fails the job. ``extra_columns`` are computed in the same Python UDF pass.
    """
    openssl.Verifier(
        certificate
    )  # Fail fast on an invalid certificate, even if the input is empty.
    ship_package(requests.sparkSession)
    limit_arrow_batch_size(requests.sparkSession)
    udf_args = [col("payload"), col("signature")]
    if only is not None:
        udf_args = [when(only, column) for column in udf_args]
    verified = requests.withColumns(
        {
            "detail": signature_verification_error(*udf_args, certificate),
            **extra_columns,
        }
    )
    return verified.withColumn("trusted", isnull("detail"))


def diagnose_signatures(requests: DataFrame, keys: DataFrame) -> DataFrame:
    """Add each request's signer (``signer_key_id``), signing time (``signed_at``) and diagnosis (``finding``).

    Signers are matched to keys by a join. Only untrusted signatures that reference a known key are verified again,
    against that key, to distinguish a retired key from a payload mismatch.
    """
    keys_by_name = (
        keys.withColumn("names", certificate_names(col("certificate_pem")))
        .withColumn("name", explode("names"))
        .groupBy("name")
        .agg(F.min(struct("key_id", "status", "certificate_pem")).alias("signer"))
    )
    verified = verify(
        requests,
        get_current_key(keys).certificate_pem,
        claim=extract_signer_info(col("signature")),
    )
    with_signer_name = verified.withColumn("name", col("claim.name"))
    needs_recheck = ~col("trusted") & isnotnull("signer")
    udf_args = (
        when(needs_recheck, col(name))
        for name in ("payload", "signature", "signer.certificate_pem")
    )
    finding_rules = {
        "TRUSTED": col("trusted"),
        "UNREADABLE": isnull("claim"),
        "UNKNOWN_SIGNER": isnull("signer"),
        "MISMATCH": isnotnull("own_fault"),
        "REVOKED_KEY": col("signer.status") == release.REVOKED,
    }
    return (
        lookup(with_signer_name, keys_by_name, "name")
        .withColumn("own_fault", signature_verification_error(*udf_args))
        .select(
            *requests.columns,
            "trusted",
            first_matching_label(finding_rules, otherwise="INACTIVE_KEY").alias(
                "finding"
            ),
            col("signer.key_id").alias("signer_key_id"),
            timestamp_seconds("claim.epoch").alias("signed_at"),
        )
    )
