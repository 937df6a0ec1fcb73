"""Stages of the corpus pipeline on rows made up for this test: missing values, repeated rows and clashing column names."""

import os

import pytest

import corpus_pipeline

LONG = " ".join(f"word{i}" for i in range(40))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(0, LONG, "en", "a"), (1, LONG + " end", "en", "a"), (2, None, "en", None), (3, "", "en", "b"), (4, "Hello there\nHello there", "en", "b"),
            (4, "Hello there\nHello there", "en", "b"), (None, "No id here", "en", "b"), (7, "x" * 100_000, "en", "b")]
    return spark.createDataFrame([(*r, len(r[1] or ""), 1, 2, 3, 4) for r in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, time int, times int, n_dropped int, _row int")


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES[:-1]], ids=lambda s: s.__name__)
def test_stage_keeps_columns_and_clean_rows(spark, docs, stage):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    kept = stage(spark, docs, root)
    assert kept.columns == docs.columns and kept.schema["n_chars"].dataType == docs.schema["n_chars"].dataType
    ids = {r.doc_id for r in kept.collect()}
    assert {0, None} <= ids or stage is corpus_pipeline.mix and None in ids
    assert all((r.time, r.times, r.n_dropped, r._row) == (1, 2, 3, 4) for r in kept.collect())
    assert stage(spark, docs.limit(0), root).count() == 0


def test_encoding_stage(spark, docs):
    rows = corpus_pipeline.encode(spark, docs, "").collect()
    assert len(rows) == 8 and all(r.n_tokens == len(r.ids) for r in rows)
