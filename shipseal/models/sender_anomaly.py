"""Detect anomalies in a sender's daily activity, which may indicate a stolen key or a broken agent.

A sender's profile is its daily volume and distribution of request kinds, both smoothed towards the global baseline
when history is sparse. A day's score is the deviance of its counts under that profile. The volume signal is two-sided
and scaled for overdispersion; a request kind contributes only when its share is higher than expected.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    lit,
    log,
    struct,
    variance,
    when,
    zeroifnull,
)

from shipseal.functions.values import first_matching_label, utc_day
from shipseal.models import store
from shipseal.operators import admission, requests, signing
from shipseal.operators.joins import lookup
from shipseal.sources import commits

FAILURE_KINDS = ("invalid", "revoked_key", "foreign_key", "bad_signature")
TRUSTED_KINDS = ("replayed", "accepted")
REQUEST_KINDS = (*FAILURE_KINDS, *TRUSTED_KINDS)
# A day is anomalous if its score exceeds both this quantile of the training scores and a floor for random noise.
_ALARM_QUANTILE = 0.99
_MIN_ALARM_SCORE = 25.0
_PRIOR_REQUESTS = 10
_PRIOR_DAYS = 0.1


def daily_activity(
    submissions_df: DataFrame, keys_df: DataFrame, ledger_df: DataFrame
) -> DataFrame:
    """Count requests per sender and UTC day, in total and by kind. Requests without a timestamp are excluded."""
    enriched_df = admission.with_ledger_entry(
        requests.parse_requests(submissions_df), ledger_df
    )
    diagnosed_df = signing.diagnose_signatures(
        requests.with_payload(enriched_df), keys_df
    )
    outcomes_df = admission.resolve_outcomes(
        diagnosed_df, "sender", "received_at", "finding"
    )
    kind_conditions = {
        "invalid": ~col("outcome").isin(
            admission.ACCEPTED, admission.REPLAYED, admission.UNTRUSTED_SIGNATURE
        ),
        "revoked_key": col("finding") == "REVOKED_KEY",
        "foreign_key": col("finding").isin("UNKNOWN_SIGNER", "INACTIVE_KEY"),
        "bad_signature": ~col("trusted"),
        "replayed": col("outcome") == admission.REPLAYED,
    }
    return (
        outcomes_df.filter(isnotnull("received_at"))
        .withColumn("kind", first_matching_label(kind_conditions, otherwise="accepted"))
        .groupBy("sender", utc_day("received_at").alias("day"))
        .agg(
            count("*").alias("requests"),
            *(count_if(col("kind") == kind).alias(kind) for kind in REQUEST_KINDS),
        )
    )


def fill_inactive_days(activity_df: DataFrame) -> DataFrame:
    """Add a zero-count row for each day after a sender's first on which only other senders were active."""
    active_days = lit(activity_df.agg(collect_set("day")).first()[0]).cast(
        "array<date>"
    )
    senders_df = activity_df.groupBy("sender").agg(F.min("day").alias("first_day"))
    date_spine_df = senders_df.select(
        "sender",
        explode(F.filter(active_days, lambda day: day > col("first_day"))).alias("day"),
    )
    counts = (
        zeroifnull(F.sum(name)).alias(name) for name in ("requests", *REQUEST_KINDS)
    )
    return (
        activity_df.unionByName(date_spine_df, allowMissingColumns=True)
        .groupBy("sender", "day")
        .agg(*counts)
    )


def _deviance(observed: Column, expected: Column) -> Column:
    return 2 * (
        when(observed > 0, observed * log(observed / expected)).otherwise(0.0)
        - (observed - expected)
    )


def _excess_share_deviance(
    kind: str, kind_group: Sequence[str], global_stats: dict
) -> Column:
    """Return the deviance of a kind's share of ``kind_group``, or zero unless it exceeds the sender's baseline."""
    global_share = global_stats["shares"][kind] / sum(
        global_stats["shares"][name] for name in kind_group
    )
    history_requests = sum(zeroifnull(f"usual.{name}") for name in kind_group)
    baseline_share = (zeroifnull(f"usual.{kind}") + _PRIOR_REQUESTS * global_share) / (
        history_requests + _PRIOR_REQUESTS
    )
    expected = baseline_share * sum(col(name) for name in kind_group)
    return _deviance(greatest(kind, expected), expected)


def _score_activity(
    activity_df: DataFrame, profiles_df: DataFrame, global_stats: dict
) -> DataFrame:
    history_requests = zeroifnull("usual.requests")
    history_days = zeroifnull("usual.days")
    baseline_volume = (history_requests + _PRIOR_DAYS * global_stats["volume"]) / (
        history_days + _PRIOR_DAYS
    )
    signals = {
        "volume": _deviance(col("requests"), baseline_volume)
        / (1 + global_stats["swing"] * baseline_volume),
        # Only trusted requests count as replays, so compare within them or moving to the current key looks like a spike.
        "replayed": _excess_share_deviance("replayed", TRUSTED_KINDS, global_stats),
        **{
            kind: _excess_share_deviance(kind, REQUEST_KINDS, global_stats)
            for kind in FAILURE_KINDS
        },
    }
    signal_structs = (
        struct(value.alias("value"), lit(name).alias("name"))
        for name, value in signals.items()
    )
    return lookup(activity_df, profiles_df, "sender").select(
        *activity_df.columns,
        baseline_volume.alias("usual_requests"),
        sum(signals.values()).alias("score"),
        greatest(*signal_structs)["name"].alias("main_signal"),
    )


def fit(activity_df: DataFrame, folder: str) -> str:
    """Fit a profile for each sender in ``activity_df``, and return the saved model's path."""
    spark = activity_df.sparkSession
    total_exprs = [
        count("*").alias("days"),
        *(zeroifnull(F.sum(name)).alias(name) for name in ("requests", *REQUEST_KINDS)),
    ]
    # The squared coefficient of variation of a sender's daily volume, in excess of that of a Poisson count.
    overdispersion = (variance("requests") - avg("requests")) / avg("requests") ** 2
    with commits.new_commit(spark, folder) as model_path:
        profiles_df = activity_df.groupBy("sender").agg(
            struct(*total_exprs).alias("usual"), overdispersion.alias("swing")
        )
        profiles_df = store.save_table(profiles_df, model_path, "senders")
        totals = activity_df.agg(*total_exprs).first()
        global_stats = {
            "volume": (totals.requests + 1) / (totals.days + 1),
            "shares": {
                kind: (totals[kind] + 1) / (totals.requests + len(REQUEST_KINDS))
                for kind in REQUEST_KINDS
            },
            "swing": max(0.0, profiles_df.agg(zeroifnull(avg("swing"))).first()[0]),
        }
        score_quantiles = _score_activity(
            activity_df, profiles_df, global_stats
        ).approxQuantile("score", [_ALARM_QUANTILE], 0.001)
        store.save_parameters(
            spark,
            model_path,
            alarm_score=max([_MIN_ALARM_SCORE, *score_quantiles]),
            **global_stats,
        )
    return model_path


def score(activity_df: DataFrame, model_path: str) -> DataFrame:
    """Add each day's ``score``, an ``anomalous`` flag, and the ``main_signal`` that contributes most."""
    spark = activity_df.sparkSession
    parameters = store.load_parameters(spark, model_path)
    scored_df = _score_activity(
        activity_df, store.load_table(spark, model_path, "senders"), parameters
    )
    return scored_df.withColumn("anomalous", col("score") > parameters["alarm_score"])
