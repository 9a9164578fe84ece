"""Test the five corpus pipeline stages individually and end to end."""

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    make_document,
    create_documents_df,
    with_conflicting_columns,
)
from tests.rows import values
from ticklake.llm.tables import DOCUMENTS, LABELS
from ticklake.storage.scratch import materialize


@pytest.fixture(scope="module")
def tables(spark, odd_corpus) -> list:
    """Return the input (with a duplicate row, null row and extra columns) and each stage output."""
    docs = DOCUMENTS.read(spark, odd_corpus)
    null_row_df = create_documents_df(spark, [make_document(None, None, source=None)])
    stage_dfs = [
        with_conflicting_columns(
            docs.union(docs.where("doc_id = 1008")).union(null_row_df)
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], odd_corpus)))
    return stage_dfs


def test_each_filter_drops_expected_rows_and_leaves_others_unchanged(
    spark, odd_corpus, tables
):
    ids = [set(values(table, "doc_id")) for table in tables]
    unknown_language, low_quality, duplicates, contaminated, _ = (
        before - after for before, after in zip(ids, ids[1:])
    )
    labels = dict(values(LABELS.read(spark, odd_corpus), "doc_id", "quality"))

    assert unknown_language == {None, 1000, 1001, 1002, 1003}
    assert low_quality & labels.keys() == {
        doc_id for doc_id, label in labels.items() if label == 0
    }
    assert duplicates - {1005} == {1009, 1010, 1011}
    assert contaminated == {1013}
    assert tables[4].count() == len(ids[4]) and {1007, 1008, 1012} <= ids[4]
    assert all(table.exceptAll(tables[0]).isEmpty() for table in tables[1:5])
    assert all(table.columns == tables[0].columns for table in tables)


def test_run_returns_mix_of_filtered_documents(spark, odd_corpus, tables):
    mixed = corpus_pipeline.run(spark, odd_corpus)
    assert mixed.columns == [*DOCUMENTS.schema.names, "copy_no", "shuffle_key"]
    assert values(mixed, *mixed.columns) == values(tables[5], *mixed.columns)
    assert set(values(mixed, "doc_id")) < set(values(tables[4], "doc_id"))
    assert max(values(mixed, "copy_no")) > 1


def test_empty_corpus_produces_empty_output(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
