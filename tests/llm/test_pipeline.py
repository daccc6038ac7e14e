"""The corpus pipeline from documents to sequences on a small corpus with nulls, repeats and copies."""

from __future__ import annotations

import corpus_pipeline
from reelstats.sources.workspace import stored
from tests.llm.rows import SCHEMA, edited, sentence

LABELS = "doc_id bigint, quality int, toxic int"


def test_every_stage_takes_effect(spark, scratch):
    good = [(i, f"{sentence(i, 70)} {sentence(200 + i % 5, 20)}", None, None, None) for i in range(60)]
    copy, near = good[3][1], edited(good[4][1] + " " + sentence(300, 200), 60)
    rows = [
        *good, (70, copy, None, None, None), (71, good[4][1] + " " + sentence(300, 200), None, None, None), (72, near, None, None, None),
        (73, f"{good[5][1]} write to made.up@example.com {sentence(400, 100)}", None, None, None),
        (74, "too short", None, None, None), (75, None, None, None, None), (None, None, None, None, None), good[9],
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(f"{scratch}/documents.parquet")
    # Everything that is long enough is trusted, so that only the fixed rules reject documents.
    spark.createDataFrame([(r[0], 1, 0) for r in rows if r[1] and len(r[1]) > 20], LABELS).write.parquet(f"{scratch}/labels.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, scratch), "stage")
        assert docs.columns == [c.split(" ")[0] for c in SCHEMA.split(", ")]
        left[name] = {r.doc_id: r.text for r in docs.collect()}
    assert not {74, 75, None} & set(left["quality rules"]) and {3, 70, 71, 72, 73} <= set(left["quality rules"])
    assert set(left["quality rules"]) - set(left["exact copies"]) == {3}
    assert set(left["exact copies"]) - set(left["near copies"]) == {72}
    assert "<EMAIL>" in left["personal data"][73] and "made.up@" not in left["personal data"][73]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, scratch)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(left["personal data"])


def test_an_empty_corpus_gives_no_sequences(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], LABELS).write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
