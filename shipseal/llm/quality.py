"""Quality rules as a short-circuit cascade, in built-in functions only.

A document is dropped by the first rule that rejects it, and later rules never look at it. So the rules that reject
most for least should come first. ``plan_cascade`` finds that order on a sample. The order changes the cost and which
rule gets the blame, never whether a document is kept.

Null and empty texts have no words and are rejected for that. Every row is judged on its own whole text, so ids and
repeated rows play no part. See ``corpus`` for further columns and empty tables.
"""

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count_if,
    get,
    greatest,
    length,
    lit,
    octet_length,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from shipseal.llm.corpus import with_derived_columns, text_or_empty
from shipseal.llm.expressions import covered_length, let, split_on_whitespace
from shipseal.scratch import materialize, short_lived

PHRASE_WORDS = 5
_MIN_TIMING_SECONDS = 1e-3


def _count_chars(text: Column, characters: str) -> Column:
    return length(text) - length(regexp_replace(text, f"{characters}+", ""))


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))


def _count_duplicates(items: Column) -> Column:
    """How many items equal an earlier one."""
    return let(items, lambda bound: size(bound) - size(array_distinct(bound)))


def _count_repeated_phrase_words(words: Column) -> Column:
    """Sorting brings equal phrases together. Most texts have none, which a hash set tells sooner."""

    def spans_of_twins(ranked: Column) -> Column:
        def has_twin(entry: Column, index: Column) -> Column:
            return entry["phrase"].isin(
                get(ranked, index - 1)["phrase"], get(ranked, index + 1)["phrase"]
            )

        starts = sort_array(F.filter(ranked, has_twin)["start"])
        return transform(
            starts,
            lambda start: struct(
                start.alias("start"), (start + PHRASE_WORDS).alias("stop")
            ),
        )

    def covered(phrases: Column) -> Column:
        placed = transform(
            phrases,
            lambda phrase, start: struct(phrase.alias("phrase"), start.alias("start")),
        )
        return when(
            _count_duplicates(phrases) > 0,
            covered_length(let(sort_array(placed), spans_of_twins)),
        ).otherwise(0)

    firsts = sequence(lit(1), size(words) - PHRASE_WORDS + 1)
    phrases = transform(
        firsts, lambda first: concat_ws(" ", F.slice(words, first, PHRASE_WORDS))
    )
    return when(size(words) > PHRASE_WORDS, let(phrases, covered)).otherwise(0)


# What rules can ask about a text, each as a function of the text and its words.
METRICS: Mapping[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: size(words),
    "word_chars": lambda text, words: length(concat_ws("", words)),
    "n_symbols": lambda text, words: _count_chars(text, "[#*$%&|<>]"),
    "n_capitals": lambda text, words: _count_chars(text, r"\p{Lu}"),
    "n_lines": lambda text, words: size(_non_blank_lines(text)),
    "n_dup_lines": lambda text, words: _count_duplicates(_non_blank_lines(text)),
    "n_repeat_words": lambda text, words: _count_repeated_phrase_words(words),
}
REPORTED_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class TextMetrics:
    """A text whose measures are computed where they are asked for, unless they are ``known`` already."""

    text: Column
    words: Column
    known: Mapping[str, Column] = field(default_factory=dict)

    def __getitem__(self, name: str) -> Column:
        return (
            self.known[name]
            if name in self.known
            else METRICS[name](self.text, self.words).cast("long")
        )


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[TextMetrics], Column]


def _has_abnormal_word_length(doc: TextMetrics) -> Column:
    return let(
        doc["word_chars"],
        lambda chars: (chars < 2 * doc["n_words"]) | (chars > 15 * doc["n_words"]),
    )


BASE_RULES = (
    Rule("too_short", lambda doc: doc["n_words"] < 10),
    Rule(
        "repeated_phrases",
        lambda doc: 100 * doc["n_repeat_words"] > 20 * doc["n_words"],
    ),
)
RULES = (
    *BASE_RULES,
    Rule("symbols", lambda doc: 100 * doc["n_symbols"] > 25 * doc["n_words"]),
    Rule("repeated_lines", lambda doc: 100 * doc["n_dup_lines"] > 40 * doc["n_lines"]),
    Rule("capitals", lambda doc: 100 * doc["n_capitals"] > 50 * doc["word_chars"]),
    Rule("word_length", _has_abnormal_word_length),
)


@dataclass(frozen=True)
class CascadeStep:
    """A rule with its seconds per document, and the share that it rejects of the sampled documents that reach it."""

    rule: Rule
    cost: float
    rejection: float


def order_rules(
    costs: Mapping[Rule, float], verdicts: Mapping[frozenset[str], int]
) -> list[CascadeStep]:
    """Take next, again and again, the rule with most rejection per cost among the documents that are left.

    ``verdicts`` counts documents by the names of the rules that reject them. Cheaper rules win ties.
    """
    steps, waiting = [], list(costs)
    while waiting:
        left = sum(verdicts.values()) or 1
        options = [
            CascadeStep(
                rule,
                costs[rule],
                sum(count for names, count in verdicts.items() if rule.name in names)
                / left,
            )
            for rule in waiting
        ]
        best = max(options, key=lambda step: (step.rejection / step.cost, -step.cost))
        steps.append(best)
        waiting.remove(best.rule)
        verdicts = {
            names: count
            for names, count in verdicts.items()
            if best.rule.name not in names
        }
    return steps


def plan_cascade(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_size: int = 2000
) -> list[CascadeStep]:
    """Try and time every rule on about ``sample_size`` documents, and put the rules in the cheapest order."""
    share = min(1.0, sample_size / max(docs.count(), 1))
    texts = docs.select(text_or_empty().alias("text")).sample(fraction=share, seed=0)
    doc = TextMetrics(col("text"), col("words"))
    with short_lived(docs.sparkSession):
        sample = materialize(
            texts.hint("rebalance").withColumn("words", split_on_whitespace(doc.text))
        )

        def seconds(condition: Column) -> float:
            began = time.perf_counter()
            sample.select(count_if(condition)).collect()
            return time.perf_counter() - began

        blamed = array_compact(
            array(*(when(rule.rejects(doc), rule.name) for rule in rules))
        )
        patterns = sample.select(blamed.alias("rules")).groupBy("rules").count()
        verdicts = {frozenset(names): count for names, count in patterns.collect()}
        reading = seconds(octet_length(doc.text) > size(doc.words))
        sampled = sum(verdicts.values()) or 1
        costs = {
            rule: max(seconds(rule.rejects(doc)) - reading, _MIN_TIMING_SECONDS)
            / sampled
            for rule in rules
        }
    return order_rules(costs, verdicts)


def _first_rejection(doc: TextMetrics, cascade: Sequence[CascadeStep]) -> Column:
    """The name of the first rule that rejects ``doc``. ``coalesce`` evaluates nothing after it."""
    return coalesce(
        *(when(step.rule.rejects(doc), step.rule.name) for step in cascade),
        lit(None).cast("string"),
    )


def apply_quality_filter(docs: DataFrame, cascade: Sequence[CascadeStep]) -> DataFrame:
    """The documents that no rule rejects, in one pass without a shuffle."""
    text = text_or_empty()
    return docs.filter(
        let(
            split_on_whitespace(text),
            lambda words: _first_rejection(TextMetrics(text, words), cascade),
        ).isNull()
    )


def assess_quality(docs: DataFrame, cascade: Sequence[CascadeStep]) -> DataFrame:
    """Add the ``REPORTED`` measures, ``base_failed`` (by one of ``BASE_RULES``), ``rejected_by`` and ``kept``."""
    text = text_or_empty()

    def judge(words: Column, measures: Column) -> Column:
        doc = TextMetrics(
            text, words, {name: measures[name] for name in REPORTED_METRICS}
        )
        failed = greatest(*(rule.rejects(doc) for rule in BASE_RULES))
        return measures.withField("base_failed", failed).withField(
            "rejected_by", _first_rejection(doc, cascade)
        )

    def measure(words: Column) -> Column:
        measures = struct(
            *(TextMetrics(text, words)[name].alias(name) for name in REPORTED_METRICS)
        )
        return let(measures, lambda known: judge(words, known))

    def columns(report: Column) -> dict[str, Column]:
        reported = {
            name: report[name]
            for name in (*REPORTED_METRICS, "base_failed", "rejected_by")
        }
        return {**reported, "kept": report["rejected_by"].isNull()}

    return with_derived_columns(docs, let(split_on_whitespace(text), measure), columns)
