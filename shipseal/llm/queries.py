"""Queries that run each corpus operator on the tables in a folder, returning digests in place of output text.

The ``_SQL`` constants are equivalent DuckDB queries for the operators that can be expressed in SQL.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, sha2, size

from shipseal.llm import (
    decontamination,
    line_dedup,
    minhash,
    mixing,
    quality,
    suffix_array,
    suffix_tree,
)
from shipseal.llm.corpus import read_table
from shipseal.llm.expressions import split_on_whitespace
from shipseal.llm.token_planes import TokenFiles, write_tokens
from shipseal.llm.tokenizing import Vocabulary
from shipseal.scratch import new_scratch_path

END_OF_DOCUMENT = 2


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and flag contaminated documents."""
    annotated = decontamination.annotate_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return annotated.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT true AS is_item, item_id AS id, text FROM benchmark
        UNION ALL SELECT false, doc_id, text FROM documents)),
windows AS (
    SELECT id::VARCHAR AS item, least(len(words), 13) AS size,
        unnest([array_to_string(words[i:i + 12], ' ') FOR i IN range(1, greatest(len(words) - 11, 2))]) AS phrase
    FROM worded WHERE is_item AND len(words) > 0),
runs AS (
    SELECT id, size, unnest(range(1, len(words) - size + 2)) AS first,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM worded, (SELECT DISTINCT size FROM windows) WHERE NOT is_item),
hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM (SELECT id, item, unnest(range(first, first + size)) AS place FROM runs JOIN windows USING (phrase, size))
    GROUP BY id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN hits USING (id) WHERE NOT is_item
"""


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return a shuffled corpus of the same expected size, with each source weighted by the square root of its size."""
    docs = read_table(spark, folder, "documents")
    return mixing.replicate(docs, mixing.compute_sampling_rates(docs))


def token_digests(files: TokenFiles) -> DataFrame:
    """Return each document's offset and length in the token files, and a checksum of the token ids read back."""
    return files.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def token_planes(
    spark: SparkSession, folder: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Tokenize all documents, write them to scratch space in document id order, and read back their digests."""
    docs = read_table(spark, folder, "documents")
    vocabulary = Vocabulary.from_file(tokenizer_file)
    return token_digests(
        write_tokens(
            docs, new_scratch_path(spark, "tokens"), vocabulary, END_OF_DOCUMENT
        )
    )


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document statistics after removing repeated 100-byte substrings, keeping the first occurrence."""
    return suffix_array.remove_repeated_bytes(
        read_table(spark, folder, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document statistics after removing every occurrence of repeated 35-word passages."""
    deduplicated = suffix_tree.remove_repeated_passages(
        read_table(spark, folder, "documents")
    )
    return deduplicated.withColumn("kept", split_on_whitespace(col("text"))).select(
        "doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(concat_ws(" ", "kept"), 256).alias("kept_sha256"),
    )


SUBSTRING_DEDUP_SQL = r"""
WITH worded AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 33)) AS first,
        unnest([array_to_string(words[i:i + 34], ' ') FOR i IN range(1, len(words) - 33)]) AS passage
    FROM worded),
removed AS (
    SELECT DISTINCT doc_id, unnest(range(first, first + 35)) AS place, true AS gone
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY passage) > 1)),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS place FROM worded)
SELECT doc_id, count(word) AS n_words, count(gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (gone IS NULL), '')) AS kept_sha256
FROM documents LEFT JOIN placed USING (doc_id) LEFT JOIN removed USING (doc_id, place) GROUP BY doc_id
"""


def shared_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document statistics after deduplicating long lines that occur in five or more documents.

    Each such line is kept only in the document with the largest id.
    """
    docs = read_table(spark, folder, "documents")
    return line_dedup.drop_shared_lines(docs, line_dedup.build_index(docs)).select(
        "doc_id",
        "n_lines",
        size("dropped").cast("long").alias("n_dropped"),
        sha2("text", 256).alias("kept_sha256"),
    )


SHARED_LINE_DEDUP_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines),
judged AS (
    SELECT *, length(key) >= 40 AND count(DISTINCT doc_id) OVER same >= 5 AND doc_id < max(doc_id) OVER same AS dropped
    FROM keyed WINDOW same AS (PARTITION BY key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the rules."""
    docs = read_table(spark, folder, "documents")
    return quality.assess_quality(docs, quality.plan_cascade(docs)).select(
        "doc_id", *quality.REPORTED_METRICS, "base_failed", "kept"
    )


QUALITY_VERDICTS_SQL = r"""
WITH worded AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
phrases AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS first,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, len(words) - 3)]) AS phrase
    FROM worded),
repeated AS (
    SELECT doc_id, len(list_distinct(flatten(list(range(first, first + 5))))) AS covered
    FROM (FROM phrases QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    NOT base_failed AND 100 * n_symbols <= 25 * n_words AND 100 * n_dup_lines <= 40 * len(lines)
        AND 100 * len(regexp_extract_all(body, '\p{Lu}')) <= 50 * word_chars
        AND word_chars BETWEEN 2 * n_words AND 15 * n_words AS kept
FROM worded LEFT JOIN repeated USING (doc_id)
"""


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, using 4-word shingles and an 80% Jaccard similarity threshold."""
    grouped = minhash.group_near_duplicates(
        read_table(spark, folder, "documents"), minhash.MinHashConfig(shingle_words=4)
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
sets AS (
    SELECT doc_id, list_distinct(
        [array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2)) IF len(words) > 0]
    ) AS shingles
    FROM worded),
held AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS here, b.doc_id AS there FROM held a JOIN held b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets UNION SELECT doc_id, there FROM reached JOIN links ON other = here)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sets JOIN reached USING (doc_id) GROUP BY doc_id
"""
