"""Small test corpora. All text is synthetic."""

import random

from pyspark.sql.functions import lit

from shipseal import schemas
from tests.support import make_df

DOCS_SCHEMA = schemas.columns(doc_id=schemas.LONG, text=schemas.STRING)
# Names that the operators use for their own columns.
CONFLICTING_COLUMNS = (
    "doc variant node root start stop size count rank shard line kept items spans pieces found words copy rate "
    "n_words removed dropped contaminated shuffle_key origin offset"
).split()


def documents(spark, texts):
    """Create a DataFrame from (doc_id, text) pairs or plain texts, which use their index as the ID."""
    return make_df(
        spark,
        [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(texts)],
        DOCS_SCHEMA,
    )


def with_conflicting_columns(docs):
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")))


def preserves_other_columns(rows, *replaced_columns):
    return all(
        row[name] == "mine"
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in replaced_columns
    )


def words(seed, count):
    """Generate random words that are very unlikely to collide across seeds."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéñ", k=rng.randrange(4, 9)))
        for _ in range(count)
    ]


def make_random_text(seed, count):
    return " ".join(words(seed, count))


def make_overlapping_texts(seed, count):
    """Generate texts from slices of shared and periodic word sequences to cover all kinds of overlapping repeats."""
    rng = random.Random(seed)
    sources = [
        words(seed + 1, 90),
        words(seed + 2, 60),
        ["la"] * 70,
        ["tic", "tac", "toe"] * 30,
        words(seed, 14) * 5,
    ]

    def sample_segment():
        source = rng.choice([*sources, words(rng.random(), 20)])
        start = rng.randrange(len(source))
        return "".join(
            word + rng.choice([" "] * 60 + ["\n", " \t"])
            for word in source[start : start + 70]
        )

    return [
        "".join(sample_segment() for _ in range(rng.randrange(4))) for _ in range(count)
    ]
