"""Test that extra input columns do not affect operator results, even when names conflict."""

import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import with_conflicting_columns
from ticklake.llm import language_id, quality, toxicity
from ticklake.llm.decontamination import find_overlaps, mark_contaminated
from ticklake.llm.embedding_duplicates import group_similar_vectors
from ticklake.llm.queries import SITE_RULES, labelled_documents
from ticklake.llm.tables import EMBEDDINGS, PAGES
from ticklake.llm.token_counts import count_tokens
from ticklake.llm.url_filter import classify_urls
from ticklake.llm.warc import write_archives
from ticklake.storage.scratch import make_scratch_folder


def languages(docs):
    return language_id.identify_languages(docs, language_id.fit_language_model(docs))


def qualities(docs):
    return quality.score_quality(docs, quality.fit_quality_model(docs))


def toxicities(docs):
    return toxicity.score_toxicity(docs, toxicity.fit_toxicity_model(docs))


def leaks(docs):
    benchmark = docs.where("doc_id = 0").withColumn("item_id", docs["doc_id"])
    return mark_contaminated(docs, find_overlaps(docs, benchmark))


def verdicts(pages):
    return classify_urls(pages, SITE_RULES)


def archived_lines(pages):
    archive_dir = make_scratch_folder(pages.sparkSession, "archives")
    write_archives(pages, archive_dir)
    return pages.sparkSession.read.text(archive_dir).where(
        "value NOT LIKE 'WARC-Date%'"
    )


@pytest.mark.parametrize(
    ("operator", "read"),
    [
        *(
            (step, labelled_documents)
            for step in (languages, qualities, toxicities, leaks)
        ),
        (count_tokens, labelled_documents),
        (verdicts, PAGES.read),
        (archived_lines, PAGES.read),
        (group_similar_vectors, EMBEDDINGS.read),
    ],
)
def test_conflicting_columns_are_overwritten_or_passed_through(
    spark, odd_corpus, operator, read
):
    df = read(spark, odd_corpus)
    expected = operator(df).toArrow()
    actual = operator(with_conflicting_columns(df)).toArrow()
    assert_same_rows(actual.select(expected.column_names), expected)
    passthrough = actual.drop_columns(expected.column_names)
    assert {
        value for column in passthrough.columns for value in column.to_pylist()
    } <= {"extra"}
