"""Tests for the pipeline stages from raw documents to token files."""

from collections import Counter

import corpus_pipeline
from shipseal.scratch import materialize
from tests.llm.corpora import (
    documents,
    preserves_other_columns,
    make_random_text,
    with_conflicting_columns,
)

DOCS_SCHEMA = "doc_id long, text string, source string"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = [
        (doc_id, make_random_text(doc_id, 60), "web" if doc_id < 90 else None)
        for doc_id in range(100)
    ]
    clean += [(None, make_random_text("long", 20_000), None)]
    low_quality = [(200, None, "web"), (201, "", "web"), (202, "spam " * 50, "web")]
    duplicates = [clean[0], (300, make_random_text(1, 58), "web")]
    contaminated = [
        (400, f"{make_random_text('before', 30)} {make_random_text('exam', 15)}", "web")
    ]
    documents(spark, [make_random_text("exam", 20)]).toDF(
        "item_id", "text"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = input_df = with_conflicting_columns(
        spark.createDataFrame(
            clean + low_quality + duplicates + contaminated, DOCS_SCHEMA
        )
    )

    outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, str(tmp_path))
        docs, rows = materialize(result), result.collect()
        assert docs.dtypes == input_df.dtypes and preserves_other_columns(rows)
        outputs.append([row[:3] for row in rows])
    assert list(map(Counter, outputs[:3])) == [
        Counter(clean + duplicates + contaminated),
        Counter(clean + contaminated),
        Counter(clean),
    ]
    assert set(outputs[3]) < set(clean) and len(set(outputs[3])) < len(outputs[3])
    stored = (
        corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
        .orderBy("start")
        .collect()
    )
    assert [row.doc_id for row in stored] == [row[0] for row in outputs[3]]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    spark.createDataFrame([], DOCS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    documents(spark, []).toDF("item_id", "text").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
