"""Pipeline from raw documents to shuffled token files: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes the session, the previous stage's output and the input table directory. All stages except the last
preserve their input columns, regardless of column names. Null and empty texts fail the quality rules, and duplicate
rows are removed by the second stage. Documents with no id or source are processed normally, and an empty table
produces empty token files.
"""

from pyspark.sql import DataFrame, SparkSession

from shipseal.llm import decontamination, minhash, mixing, quality
from shipseal.llm.corpus import filter_preserving_columns, read_table
from shipseal.llm.queries import END_OF_DOCUMENT, token_digests
from shipseal.llm.token_planes import write_tokens
from shipseal.llm.tokenizing import Vocabulary
from shipseal.scratch import new_scratch_path, short_lived


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule."""
    return quality.apply_quality_filter(docs, quality.plan_cascade(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (80% similarity on 5-word shingles)."""
    return minhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return filter_preserving_columns(
        docs,
        lambda df: decontamination.annotate_contamination(df, benchmark).filter(
            "not contaminated"
        ),
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share, then shuffle. Replicated documents keep their id."""
    return filter_preserving_columns(
        docs,
        lambda df: mixing.replicate(df, mixing.compute_sampling_rates(df)),
        "source",
    )


def encode_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the mixed documents as token files in shuffled order and return digests of their contents.

    Files are written to the new directory ``output``, or to a scratch path by default.
    """
    output_dir = output or new_scratch_path(spark, "tokens")
    shuffled = mixing.restore_shuffle(docs)
    return token_digests(
        write_tokens(
            shuffled,
            output_dir,
            Vocabulary.from_file(),
            END_OF_DOCUMENT,
            order="shuffle_key",
        )
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("token_output", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply ``STAGES`` to the documents in ``sf_dir`` and write the token files to ``output``.

    Each intermediate result is materialized as Parquet and deleted once the next stage has written its output.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return read_table(spark, sf_dir, "documents")
        _, stage = STAGES[num_stages - 1]
        options = {"output": output} if stage is encode_tokens else {}
        with short_lived(spark) as materialize_result:
            return materialize_result(
                stage(spark, run_stages(num_stages - 1), sf_dir, **options)
            )

    return run_stages(len(STAGES))
