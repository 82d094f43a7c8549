"""Tests for near-duplicate grouping, checked against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np

from shipseal.llm import set_join
from shipseal.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    group_near_duplicates,
    compute_half_keys,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    preserves_other_columns,
    make_random_text,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows


def apply_random_edits(original_words, rng, num_edits):
    edited_words = list(original_words)
    for pos in rng.sample(range(len(edited_words)), num_edits):
        edited_words[pos] = words(rng.random(), 1)[0]
    return " ".join(edited_words)


def make_sets_df(spark, sets, groups):
    rows = [
        (node, group, sorted(elements))
        for node, (elements, group) in enumerate(zip(sets, groups))
    ]
    return spark.createDataFrame(rows, "node long, group long, elements array<long>")


def test_groups_match_brute_force(spark):
    rng = random.Random(3)
    chain = words("chain", 400)
    boilerplate = make_random_text("boilerplate", 60)
    texts = [
        None,
        "",
        " ",
        "Two words",
        "two\tWORDS",
        "two",
        "É",
        "é",
        "la " * 50,
        "la " * 4,
        "la " * 3,
    ]
    texts += [
        make_random_text("at", 103),
        make_random_text("at", 83),
        make_random_text("below", 103),
        make_random_text("below", 82),
    ]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        apply_random_edits(words("crowd", 120), rng, rng.randrange(1, 5))
        for _ in range(150)
    ]
    texts += [
        f"{boilerplate} {make_random_text(i, rng.randrange(5, 30))}" for i in range(80)
    ]
    texts += [make_random_text("long", 30_000), make_random_text("long", 29_000)]
    rng.shuffle(texts)
    actual_df = group_near_duplicates(
        documents(spark, texts), MinHashConfig(shingle_words=4)
    ).drop("text")
    expected = [
        (i, size, root, i == root)
        for i, (size, root) in enumerate(brute_force.components(texts, 4))
    ]
    assert_same_rows(actual_df, expected)


def test_half_key_collision_rate_follows_jaccard_similarity():
    shingle_hashes = np.random.default_rng(0).integers(0, 2**64, (3000, 100), np.uint64)
    collisions = compute_half_keys(
        list(shingle_hashes[:, :90]), MinHashConfig()
    ) == compute_half_keys(list(shingle_hashes[:, 10:]), MinHashConfig())
    assert abs(collisions.mean() - 0.8**3) < 0.01 and collisions.sum(axis=1).min() >= 2


def test_prefix_filter_finds_all_similar_cross_group_pairs(spark):
    rng = random.Random(4)
    element_pool = [
        rng.getrandbits(54) * 1024 + rng.choice([0, 63, 500, 1023]) - 2**63
        for _ in range(16)
    ]
    sets = [set(rng.sample(element_pool, rng.randrange(1, 16))) for _ in range(120)]
    groups = [rng.choice([0, 0, 1, 2, node]) for node in range(120)]
    sets_df = make_sets_df(spark, sets, groups)
    edges_df = set_join.verify_candidate_pairs(
        set_join.find_cross_group_candidates(sets_df, 80, lane_size=7), sets_df, 80
    )
    cross_group_pairs = [
        (a, b) for a, b in combinations(range(120), 2) if groups[a] != groups[b]
    ]
    similar_pairs = [
        (a, b)
        for a, b in cross_group_pairs
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    ]
    assert len(similar_pairs) > 50
    assert_same_rows(map(sorted, edges_df.collect()), similar_pairs)


def test_large_group_and_shared_passage_yield_no_candidates(spark):
    near_duplicates = [{*range(40), 1000 + node} for node in range(500)]
    partial_overlaps = [
        {*range(30), *range(10_000 + 20 * node, 10_010 + 20 * node)}
        for node in range(500)
    ]
    sets_df = make_sets_df(
        spark, near_duplicates + partial_overlaps, [0] * 500 + list(range(1, 501))
    )
    assert set_join.find_cross_group_candidates(sets_df, 80).isEmpty()


def test_variants_just_below_threshold_yield_few_candidates(spark):
    rng = random.Random(7)
    original = [rng.getrandbits(63) for _ in range(150)]
    variants = [
        {*rng.sample(original, 138), *(rng.getrandbits(63) for _ in range(12))}
        for _ in range(600)
    ]
    assert (
        set_join.find_cross_group_candidates(
            make_sets_df(spark, variants, range(600)), 80
        ).count()
        < 600
    )


def test_handles_edge_case_rows(spark):
    text_a, text_b, text_c = (make_random_text(seed, 40) for seed in range(3))
    rows = [
        (None, text_a),
        (5, text_a),
        (5, text_a),
        (5, text_b),
        (None, text_c),
        (6, None),
        (7, None),
    ]
    actual = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert_same_rows([row[:2] for row in actual], rows[2:])
    assert preserves_other_columns(actual)


def test_handles_empty_input(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []
