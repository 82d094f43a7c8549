"""Mix sources to target weights by Poisson replication, in built-in functions only.

A source's repetition rate is the size that it should have in the mix, over the size that it has. Each document is
then copied a Poisson-distributed number of times with that mean, so the mix meets its weights in expectation
without any task seeing a whole source. All chance comes from hashes: a retried task or a second run gives the same.

Documents without a source form a source of their own, named ``None``. Null and empty texts have no size but are
copied like the rest of their source; a source with no size at all is left out. Repeated rows all get the same number
of copies. See ``corpus`` for ids, further columns and empty tables.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    exp,
    explode,
    lit,
    log,
    octet_length,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from shipseal.llm.corpus import (
    key_columns,
    materialize_lookup_table,
    text_or_empty,
    temp_column_name,
)
from shipseal.llm.expressions import let
from shipseal.scratch import materialize

_DOUBLE_BITS = 53


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Per source: its ``size``, its share ``weight`` of the mix, and the ``rate`` that gives it that share.

    ``weights`` need not add up to 1, and a source that they don't name gets none. Without them, a source weighs its
    size to the power 1 / ``temperature``, which lifts the small ones. The mix is ``epochs`` times as large as the
    corpus. Documents are measured by ``size``, such as a count of tokens, or else in UTF-8 bytes.
    """
    if (
        temperature <= 0
        or epochs < 0
        or any(weight < 0 for weight in (weights or {}).values())
    ):
        raise ValueError(
            "The temperature must be positive, and neither epochs nor weights may be negative."
        )
    size = octet_length(text_or_empty()) if size is None else coalesce(size, lit(0))
    sources = docs.groupBy(col("source").cast("string").alias("source")).agg(
        F.sum(size).alias("size")
    )
    if weights is None:
        weight = F.pow("size", 1 / temperature)
    else:
        named = (
            when(col("source").eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
        weight = coalesce(*named, lit(0.0))
    sources = materialize(
        sources.withColumn("weight", when(col("size") > 0, weight).otherwise(0.0))
    )
    total_size, total_weight = sources.select(F.sum("size"), F.sum("weight")).first()
    rate = try_divide(col("weight") * float(epochs * (total_size or 0)), "size")
    shares = sources.withColumn("weight", col("weight") / (total_weight or 1.0))
    return shares.withColumn("rate", coalesce(rate, lit(0.0)))


def poisson_quantile(mean: Column, probability: Column) -> Column:
    """The least k with P(X <= k) > ``probability`` for a Poisson variable X, and 0 for a null or zero ``mean``.

    Terms are carried as logarithms, which don't underflow for large means. They are added up to where the rest
    of the distribution is too small for a double to tell.
    """
    last = ceil(mean + 10 * sqrt(mean) + 20).cast("int")

    def invert(target: Column) -> Column:
        def add_term(so_far: Column, following: Column) -> Column:
            total = so_far["total"] + exp(so_far["log_term"])
            log_term = so_far["log_term"] + log(mean / following)
            passed = so_far["passed"] + (total <= target).cast("int")
            return struct(
                log_term.alias("log_term"), total.alias("total"), passed.alias("passed")
            )

        start = struct(
            (-mean).alias("log_term"), lit(0.0).alias("total"), lit(0).alias("passed")
        )
        return aggregate(
            sequence(lit(1), last), start, add_term, lambda done: done["passed"]
        )

    return when(mean > 0, let(probability, invert)).otherwise(0)


def _explode_copies(docs: DataFrame, count: Column, seed: int) -> DataFrame:
    copies = docs.withColumn("copy", explode(when(count > 0, sequence(lit(1), count))))
    return copies.withColumn("shuffle_key", xxhash64(lit(seed), *key_columns(), "copy"))


def replicate(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """One row per copy, in a random order. ``copy`` counts from 1, and the order is that of ``shuffle_key``."""
    name = temp_column_name()
    table = materialize_lookup_table(rates.select(struct("source", "rate").alias(name)))
    rated = docs.join(
        table, col("source").cast("string").eqNullSafe(col(name)["source"]), "left"
    )
    draw = (
        shiftrightunsigned(xxhash64(lit(seed), *key_columns()), 64 - _DOUBLE_BITS)
        / 2.0**_DOUBLE_BITS
    )
    counted = rated.withColumn(name, poisson_quantile(col(name)["rate"], draw))
    return _explode_copies(counted, col(name), seed).drop(name).orderBy("shuffle_key")


def restore_shuffle(mixed: DataFrame, seed: int = 0) -> DataFrame:
    """doc_id, text, ``copy`` and ``shuffle_key`` of a mix that was stored without the last two."""
    counted = mixed.groupBy("doc_id", "text").agg(
        F.count("*").cast("int").alias("copies")
    )
    return _explode_copies(counted, col("copies"), seed).drop("copies")
