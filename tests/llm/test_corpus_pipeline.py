"""The stages of the corpus pipeline on odd rows, and all of them together."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from starloom.llm.common import read_table

# Made up for the test.
STORY = ("The old harbour was quiet that morning, and the fishermen had already pulled their boats onto the sand "
         "before the storm that everyone in the village expected reached the long stone wall around the bay.")
ROWS = [(1, STORY), (1, STORY), (2, STORY), (2, "A short note about the weather in the northern hills today and tomorrow."),
        (None, STORY), (None, "Another text that nobody gave an id, about gardens and the plants that grow in them."),
        (3, None), (4, ""), (5, " \n ")]


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def docs(spark, folder):
    like = read_table(spark, folder, "documents").schema
    rows = [tuple({"doc_id": key, "text": text, "lang": "en"}.get(f.name) for f in like) for key, text in ROWS]
    return spark.createDataFrame(rows, like)


def texts(rows):
    return sorted((r.doc_id or 0, r.text or "") for r in rows)


def test_one_row_of_each_group_stays(spark, folder, docs):
    kept = texts(corpus_pipeline.distinct_documents(spark, docs, folder).collect())
    assert [text for _, text in kept].count(STORY) == 1
    assert [text for _, text in kept if text != STORY] == [
        text for _, text in sorted((key or 0, text or "") for key, text in ROWS if text != STORY)]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_odd_rows_and_empty_tables(spark, folder, docs, name, stage):
    found = stage(spark, docs, folder)
    assert found.columns[:len(docs.columns)] == docs.columns
    assert {r.doc_id for r in found.collect()} <= {key for key, _ in ROWS}
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_clean_documents_pass_all_stages(spark, folder):
    found = corpus_pipeline.run(spark, folder)
    assert 0.85 * read_table(spark, folder, "documents").count() < found.count()
    assert found.where("size(tokens) = 0 and length(text) > 0").isEmpty()
