"""Find benchmark passages in a corpus with a positional inverted index, in built-in functions only.

The index holds one posting for every word of the corpus. A benchmark item is searched as phrases: each run of
``window`` words, or the whole item if it is shorter. The postings of a phrase's rarest word, moved back by that
word's place in the phrase, say where the phrase may start. They are intersected with those of the next rarest words,
and the few starts that are left are confirmed on the text. The long lists of common words are never shuffled.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A null or empty text or item
has none and matches nothing. Items that share an id count once, and a null item id reads as an empty one. See
``corpus`` for repeated rows, further columns and empty tables.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    collect_set,
    element_at,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    nullif,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from shipseal.llm.corpus import (
    DOC_KEY,
    NULL_ID_SENTINEL,
    annotate,
    select_keyed_texts,
    materialize_lookup_table,
    working_space,
)
from shipseal.llm.expressions import ascii_lower, covered_length, let
from shipseal.operators.joins import lookup
from shipseal.scratch import materialize

# Lists are joined within blocks of 32 positions, so that a long text costs no more per word than a short one.
_BLOCK_BITS = 5


@dataclass(frozen=True)
class SearchConfig:
    """Phrases have ``window`` words, and ``lists`` posting lists are intersected for each, which sets only the cost.

    A phrase matches by proximity where its rarest word is in its place, and every other at most ``slop`` from it.
    """

    window: int = 13
    slop: int = 2
    lists: int = 2

    def __post_init__(self) -> None:
        if self.window < 1 or self.slop < 0 or self.lists < 1:
            raise ValueError(
                "window and lists must be positive, and slop may not be negative."
            )


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(ascii_lower(text), lit(r"[\p{Alnum}\P{ASCII}]+"), 0)


def build_postings(docs: DataFrame) -> DataFrame:
    """The index: ``term`` (a hash of the word), ``KEY`` and ``position``. Store it to search a corpus repeatedly.

    Each task inverts its own documents into a segment sorted by term. That takes no shuffle, and the list of a
    frequent word stays spread over all segments.
    """
    placed = select_keyed_texts(docs).select(
        *DOC_KEY, posexplode(_extract_words(col("text"))).alias("position", "word")
    )
    return placed.select(
        xxhash64("word").alias("term"), *DOC_KEY, "position"
    ).sortWithinPartitions("term")


def _extract_benchmark_phrases(benchmark: DataFrame, window: int) -> DataFrame:
    """item_id, words and ``phrase``, which is the same wherever the words are."""

    def windows(words: Column) -> Column:
        firsts = sequence(lit(1), greatest(size(words) - window + 1, lit(1)))
        return when(
            size(words) > 0,
            transform(firsts, lambda first: F.slice(words, first, window)),
        )

    item = coalesce(col("item_id").cast("string"), lit("")).alias("item_id")
    phrases = benchmark.select(
        item,
        explode(let(_extract_words(col("text").cast("string")), windows)).alias(
            "words"
        ),
    )
    return phrases.distinct().withColumn("phrase", xxhash64("words"))


def _rank_terms_by_rarity(phrases: DataFrame, postings: DataFrame) -> DataFrame:
    """Every word of every phrase with its ``place`` in it and its ``rarity``, which is 1 for the rarest."""
    placed = phrases.select("phrase", posexplode("words").alias("place", "word"))
    terms = placed.select("phrase", "place", xxhash64("word").alias("term"))
    counts = (
        postings.groupBy("term")
        .count()
        .join(
            materialize_lookup_table(terms.select("term").distinct()),
            "term",
            "left_semi",
        )
    )
    by_count = Window.partitionBy("phrase").orderBy(asc_nulls_first("count"), "place")
    return lookup(terms, materialize_lookup_table(counts), "term").withColumn(
        "rarity", row_number().over(by_count)
    )


def _intersect_postings(
    postings: DataFrame, terms: DataFrame, search: SearchConfig
) -> DataFrame:
    """The starts at which a phrase's rarest word stands in its place, and the next rarest near theirs.

    A phrase with fewer words than there are lists looks its last one up again.
    """
    ranked = sort_array(collect_list(struct("rarity", "term", "place"))).alias("ranked")
    plans = terms.filter(col("rarity") <= search.lists).groupBy("phrase").agg(ranked)
    picks = [
        element_at("ranked", least(lit(step + 1), size("ranked")))
        for step in range(search.lists)
    ]
    columns = {
        f"{name}{step}": pick[name]
        for step, pick in enumerate(picks)
        for name in ("term", "place")
    }
    plans = materialize_lookup_table(plans.withColumns(columns).drop("ranked"))

    starts = postings.join(plans, col("term") == col("term0"))
    starts = starts.withColumn("start", col("position") - col("place0")).drop(
        "term", "position"
    )
    for step in range(1, search.lists):
        needed = materialize_lookup_table(
            plans.select(col(f"term{step}").alias("term")).distinct()
        )
        listed = postings.join(needed, "term").withColumn(
            "block", shiftright("position", _BLOCK_BITS)
        )
        listed = listed.toDF(*(f"listed_{name}" for name in listed.columns))
        due = col("start") + col(f"place{step}")
        blocks = sequence(
            shiftright(due - search.slop, _BLOCK_BITS),
            shiftright(due + search.slop, _BLOCK_BITS),
        )
        wanted = starts.withColumn("term", col(f"term{step}")).withColumn(
            "block", explode(blocks)
        )
        same = [
            col(name) == col(f"listed_{name}") for name in ("term", *DOC_KEY, "block")
        ]
        starts = wanted.join(
            listed,
            [*same, F.abs(col("listed_position") - due) <= search.slop],
            "left_semi",
        )
    return starts.select(*DOC_KEY, "phrase", "start")


def _verify_candidates(
    starts: DataFrame, docs: DataFrame, phrases: DataFrame, search: SearchConfig
) -> DataFrame:
    """Compare whole phrases with the words around their starts. Only texts that have a start are split again."""

    def passages(words: Column) -> Column:
        def passage(found: Column) -> Column:
            first = greatest(found["start"] - search.slop, lit(0))
            around = F.slice(words, first + 1, search.window + 2 * search.slop)
            return found.withField("lead", found["start"] - first).withField(
                "passage", around
            )

        return transform("found", passage)

    def is_near(word: Column, place: Column) -> Column:
        nearby = (
            get("passage", col("lead") + place + shift)
            for shift in range(-search.slop, search.slop + 1)
        )
        return coalesce(word.isin(*nearby), lit(False))

    by_document = starts.groupBy(DOC_KEY).agg(
        collect_set(struct("phrase", "start")).alias("found")
    )
    texts = lookup(select_keyed_texts(docs), by_document, DOC_KEY, "inner")
    compared = lookup(
        texts.select(*DOC_KEY, inline(let(_extract_words(col("text")), passages))),
        phrases,
        "phrase",
        "inner",
    )
    exact = F.slice("passage", greatest("lead", lit(0)) + 1, size("words")) == col(
        "words"
    )
    stop = col("start") + size("words")
    near = compared.filter(~array_contains(transform("words", is_near), False))
    return near.select(
        *DOC_KEY,
        "phrase",
        "start",
        stop.alias("stop"),
        (exact & (col("start") >= 0)).alias("exact"),
    )


def _compute_matches(
    docs: DataFrame, postings: DataFrame, items: DataFrame, search: SearchConfig
) -> DataFrame:
    phrases = materialize(items.select("phrase", "words").distinct())
    starts = materialize(
        _intersect_postings(postings, _rank_terms_by_rarity(phrases, postings), search)
    )
    return materialize(_verify_candidates(starts, docs, phrases, search).distinct())


def find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    search: SearchConfig = SearchConfig(),
    postings: DataFrame | None = None,
) -> DataFrame:
    """Every match of a phrase: doc_id, item_id (as text), the word positions ``start`` and ``stop``, and ``exact``.

    A match that isn't exact is one by proximity. ``postings`` is a stored result of ``postings_of(docs)``. Without
    it, the index is built for this call.
    """
    with working_space(docs.sparkSession) as keep:
        postings = materialize(build_postings(docs)) if postings is None else postings
        items = materialize(_extract_benchmark_phrases(benchmark, search.window))
        matches = _compute_matches(docs, postings, items, search).join(
            items.drop("words"), "phrase"
        )
        return keep(
            matches.select(
                nullif("doc", lit(NULL_ID_SENTINEL)).alias("doc_id"),
                "item_id",
                "start",
                "stop",
                "exact",
            )
        )


def annotate_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    search: SearchConfig = SearchConfig(),
    postings: DataFrame | None = None,
    percent: int = 5,
) -> DataFrame:
    """Add to each document what ``find_matches`` finds in it.

    ``n_hit`` of its ``n_words`` lie in exact matches, of the ``items`` whose ids are listed in text order.
    ``near_items`` match only by proximity. It is ``contaminated`` if at least ``percent`` of its words, and at least
    one, are hit.
    """
    with working_space(docs.sparkSession) as keep:
        postings = materialize(build_postings(docs)) if postings is None else postings
        items = materialize(_extract_benchmark_phrases(benchmark, search.window))
        matches = _compute_matches(docs, postings, items, search)
        spans = sort_array(collect_list(struct("start", "stop")))
        hits = (
            matches.filter("exact")
            .groupBy(DOC_KEY)
            .agg(covered_length(spans).alias("n_hit"))
        )
        matched = (
            matches.select(*DOC_KEY, "phrase", "exact")
            .distinct()
            .join(items.drop("words"), "phrase")
        )
        named = matched.groupBy(DOC_KEY).agg(
            sort_array(collect_set(when(col("exact"), col("item_id")))).alias(
                "exact_items"
            ),
            sort_array(collect_set("item_id")).alias("all_items"),
        )
        lengths = postings.groupBy(DOC_KEY).agg(
            (F.max("position") + 1).cast("long").alias("n_words")
        )
        findings = keep(
            lengths.join(hits, DOC_KEY, "left").join(named, DOC_KEY, "left")
        )

    def columns(found: Column) -> dict[str, Column]:
        n_words, n_hit = (
            coalesce(found[name], lit(0)) for name in ("n_words", "n_hit")
        )
        none = array().cast("array<string>")
        return {
            "n_words": n_words,
            "n_hit": n_hit,
            "items": coalesce(found["exact_items"], none),
            "near_items": coalesce(
                array_except(found["all_items"], found["exact_items"]), none
            ),
            "contaminated": (n_hit > 0) & (100 * n_hit >= percent * n_words),
        }

    return annotate(docs, findings, columns)
