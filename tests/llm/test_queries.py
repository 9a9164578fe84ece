"""Tests for the corpus queries on sample, edge-case and empty tables."""

import inspect
import os
import zlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.compare import assert_matches_sql
from tests.llm.corpus import write_edge_case_corpus
from tests.rows import values, write_table
from ticklake.llm import queries, queries_sql
from ticklake.llm.tables import DOCUMENTS, LABELS
from ticklake.llm.token_counts import DEFAULT_TOKENIZER

QUERIES = [
    function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
]

SQL_BY_CORPUS_QUERY = {
    queries.url_verdicts: queries_sql.URL_VERDICTS,
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
    queries.embedding_duplicate_groups: queries_sql.EMBEDDING_DUPLICATE_GROUPS,
    queries.warc_round_trip: queries_sql.ARCHIVED_PAGES,
}

# (query, holdout remainder, holdout modulus, prediction column, label table, label column)
CLASSIFIERS = [
    (queries.document_languages, 2, 4, "lang_pred", DOCUMENTS, "lang"),
    (queries.toxicity_scores, 2, 4, "predicted", LABELS, "toxic"),
    (queries.quality_scores, 0, 5, "predicted", LABELS, "quality"),
]


@pytest.fixture(params=["sample_corpus", "odd_corpus"])
def corpus(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("query", SQL_BY_CORPUS_QUERY)
def test_query_matches_reference_sql(spark, corpus, query):
    assert_matches_sql(query(spark, corpus), corpus, SQL_BY_CORPUS_QUERY[query])


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


@pytest.mark.parametrize("classifier", CLASSIFIERS, ids=lambda case: case[0].__name__)
def test_classifier_has_low_holdout_error(spark, sample_corpus, classifier):
    query, _, _, prediction_col, table, label_col = classifier
    scored_pdf = query(spark, sample_corpus).toPandas()
    assert len(scored_pdf) == DOCUMENTS.read(spark, sample_corpus).count()
    assert scored_pdf["score"].between(0, 1).all()
    labels_pdf = (
        table.read(spark, sample_corpus).select("doc_id", label_col).dropna().toPandas()
    )
    holdout_pdf = scored_pdf.query("held_out").merge(labels_pdf)
    baseline_accuracy = holdout_pdf[label_col].value_counts(normalize=True).max()
    assert (holdout_pdf[prediction_col] != holdout_pdf[label_col]).mean() < min(
        0.07, (1 - baseline_accuracy) / 2
    )


@pytest.mark.parametrize("classifier", CLASSIFIERS, ids=lambda case: case[0].__name__)
def test_holdout_labels_do_not_leak_into_scores(
    spark, odd_corpus, tmp_path, classifier
):
    query, remainder, modulus, _, table, label_col = classifier
    path = Path(table.path(write_edge_case_corpus(tmp_path)))
    rows = pq.read_table(path).to_pylist()

    def is_held_out(doc_id: int) -> bool:
        return zlib.crc32(str(doc_id).encode()) % modulus == remainder

    for row in rows:
        if is_held_out(row["doc_id"]):
            row[label_col] = "other" if label_col == "lang" else int(not row[label_col])
    write_table(path, rows, table.schema)

    scores = values(query(spark, odd_corpus), "doc_id", "held_out", "score")
    assert values(query(spark, str(tmp_path)), "doc_id", "held_out", "score") == scores
    assert all(held_out == is_held_out(doc_id) for doc_id, held_out, _ in scores)


def test_token_counts_match_tokenizer(spark, corpus):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    ids, texts = zip(
        *values(DOCUMENTS.read(spark, corpus).fillna(""), "doc_id", "text")
    )
    counts = map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False))
    assert values(
        queries.token_counts(spark, corpus), "doc_id", "n_tokens", "over_limit"
    ) == [(doc_id, count, count > 2048) for doc_id, count in zip(ids, counts)]


def test_contamination_flags_only_injected_benchmark_passage(spark, odd_corpus):
    contaminated_df = queries.benchmark_contamination(spark, odd_corpus).where(
        "contaminated"
    )
    assert values(contaminated_df, "doc_id", "item_id", "overlap_words") == [
        (1013, 2, 30)
    ]
