"""Tests for quality metrics and rule evaluation order."""

from pyspark.sql.functions import avg, col, raise_error

from shipseal.llm import quality
from shipseal.llm.corpus import read_table
from shipseal.llm.quality import RULES, Rule, CascadeStep
from tests.llm.corpora import (
    documents,
    preserves_other_columns,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

STEPS_IN_RULE_ORDER = [CascadeStep(rule, 1.0, 0.0) for rule in RULES]


def test_quality_metrics(spark):
    texts = [
        None,
        "",
        "é#  <b>\x0bx\xa0y",
        "a\n \n \na\na \na",
        "x " * 5,
        "x " * 6,
        "a b c d e f g a b c d e f h",
    ]
    metrics_df = (
        quality.assess_quality(documents(spark, texts), STEPS_IN_RULE_ORDER)
        .orderBy("doc_id")
        .select(*quality.REPORTED_METRICS)
    )
    phrase_metrics = [(5, 5, 0, 0, 0), (6, 6, 0, 0, 6), (14, 14, 0, 0, 12)]
    assert metrics_df.collect() == [
        (0, 0, 0, 0, 0),
        (0, 0, 0, 0, 0),
        (3, 8, 3, 0, 0),
        (4, 4, 0, 2, 0),
        *phrase_metrics,
    ]


def test_rule_threshold_boundaries(spark):
    phrase = make_random_text("phrase", 5)
    cases = {
        make_random_text(1, 10): None,
        make_random_text(1, 9): "too_short",
        f"{phrase} {make_random_text(2, 40)} {phrase}": None,
        f"{phrase} {make_random_text(2, 39)} {phrase}": "repeated_phrases",
        make_random_text(3, 12) + "###": None,
        make_random_text(3, 12) + "####": "symbols",
        "menu\nmenu\nmenu\nhome\n" + make_random_text(4, 20): None,
        "menu\nmenu\nmenu\n" + make_random_text(4, 20): "repeated_lines",
        make_random_text(5, 20).title(): None,
        make_random_text(5, 20).upper(): "capitals",
        " ".join("abcdefghijkl"): "word_length",
        f"{phrase} {make_random_text(6, 60_000)} {phrase}": None,
    }
    docs = documents(spark, cases)
    base_rule_names = [rule.name for rule in quality.BASE_RULES]
    verdicts_df = quality.assess_quality(docs, STEPS_IN_RULE_ORDER).select(
        "doc_id", "rejected_by", "base_failed", "kept"
    )
    assert_same_rows(
        verdicts_df,
        [
            (doc_id, rule, rule in base_rule_names, not rule)
            for doc_id, rule in enumerate(cases.values())
        ],
    )
    filtered_df = quality.apply_quality_filter(docs, STEPS_IN_RULE_ORDER[::-1]).select(
        "text"
    )
    assert_same_rows(filtered_df, [(text,) for text, rule in cases.items() if not rule])


def test_rules_are_ordered_by_marginal_rejection_rate_per_cost():
    cheap, overlapping, costly, no_op = (
        Rule(name, None) for name in ("cheap", "overlapping", "costly", "idle")
    )
    verdict_counts = {
        frozenset({"cheap", "overlapping"}): 20,
        frozenset({"costly"}): 40,
        frozenset(): 40,
    }
    steps = quality.order_rules(
        {no_op: 3.0, costly: 10.0, overlapping: 2.0, cheap: 1.0}, verdict_counts
    )
    assert [(step.rule, step.rejection) for step in steps] == [
        (cheap, 0.2),
        (costly, 0.5),
        (overlapping, 0),
        (no_op, 0),
    ]


def test_cascade_is_planned_from_sample_and_short_circuits_on_rejection(spark):
    docs = documents(spark, ["too short"] * 300)
    first_step = quality.plan_cascade(docs, RULES[::-1], sample_size=50)[0]
    assert (first_step.rule.name, first_step.rejection) == ("too_short", 1.0)
    raising_step = CascadeStep(
        Rule("trap", lambda doc: raise_error(doc.text).cast("boolean")), 1.0, 0.0
    )
    assert (
        quality.apply_quality_filter(docs, [first_step, raising_step]).collect() == []
    )


def test_verdicts_agree_with_labels(spark, tables):
    docs, labels = (
        read_table(spark, str(tables.with_name("sf0.01")), name)
        for name in ("documents", "labels")
    )
    labelled_df = quality.assess_quality(docs, STEPS_IN_RULE_ORDER).join(
        labels, "doc_id"
    )
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.95 and pass_rates[0] < 0.2


def test_handles_nulls_duplicates_and_empty_input(spark):
    rows = [
        (None, make_random_text(1, 20)),
        (1, make_random_text(1, 20)),
        (1, make_random_text(1, 20)),
        (1, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    assessed = quality.assess_quality(docs, quality.plan_cascade(docs)).collect()
    assert_same_rows([row[:2] for row in assessed if row.kept], rows[:3])
    assert preserves_other_columns(assessed, "kept", "n_words")
    assert (
        quality.assess_quality(
            docs.limit(0), quality.plan_cascade(docs.limit(0))
        ).collect()
        == []
    )
