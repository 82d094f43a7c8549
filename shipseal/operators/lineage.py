"""Trace relationships between entries and between bundles through the entry ids they reference."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, lit, when

from shipseal.functions.release import BUILD, WITHDRAWAL
from shipseal.functions.values import first_matching_label
from shipseal.operators.graph import connected_components, find_roots
from shipseal.operators.joins import lookup


def supersession_chains(manifest: DataFrame) -> DataFrame:
    """Trace each superseding entry to the root of its chain and classify it as ROOTED, DANGLING or CYCLE.

    An entry that supersedes several others follows the smallest ``supersedes_id``.
    """
    edges = (
        manifest.filter(isnotnull("entry_id") & (col("supersedes_id") != ""))
        .groupBy(col("entry_id").alias("node"))
        .agg(F.min("supersedes_id").alias("parent"))
    )
    entries = (
        manifest.select(col("entry_id").alias("root"))
        .distinct()
        .withColumn("logged", lit(True))
    )
    state = first_matching_label(
        {"CYCLE": isnull("root"), "ROOTED": col("logged")}, otherwise="DANGLING"
    )
    return lookup(find_roots(edges), entries, "root").select(
        col("node").alias("entry_id"),
        col("root").alias("root_id"),
        "depth",
        state.alias("state"),
    )


def bundle_groups(manifest: DataFrame) -> DataFrame:
    """Group the bundles that build or withdraw the same entry ids and so cannot be reconciled independently.

    Bundles that share an entry id are each linked to their smallest bundle id, which avoids generating all pairs.
    """
    records = manifest.filter(isnotnull("bundle_id"))
    record_type = col("record_type")
    referenced_id = when(record_type == BUILD, col("entry_id")).when(
        record_type == WITHDRAWAL, col("supersedes_id")
    )
    references = (
        records.select(referenced_id.alias("id"), "bundle_id")
        .filter(col("id") != "")
        .distinct()
    )
    shared_ids = (
        references.groupBy("id")
        .agg(F.min("bundle_id").alias("least"), F.max("bundle_id").alias("greatest"))
        .filter(col("least") != col("greatest"))
    )
    edges = lookup(references, shared_ids, "id", "inner").select(
        col("bundle_id").alias("a"), col("least").alias("b")
    )
    bundle_roots = connected_components(edges).withColumnRenamed("node", "bundle_id")
    group_sizes = bundle_roots.groupBy(col("root").alias("group_id")).agg(
        (count("*") + 1).alias("members")
    )
    memberships = (
        records.select("bundle_id")
        .distinct()
        .join(bundle_roots, "bundle_id", "left")
        .select("bundle_id", coalesce("root", "bundle_id").alias("group_id"))
    )
    return lookup(memberships, group_sizes, "group_id").select(
        "bundle_id", "group_id", coalesce("members", lit(1)).alias("group_size")
    )
