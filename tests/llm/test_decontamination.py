"""Test spaced-seed search against a brute-force comparison of all window pairs."""

import random
from itertools import combinations

import pytest
from pyspark.sql import DataFrame

from tests.llm.corpus import make_document, create_documents_df, mutate_text, words
from tests.rows import values
from ticklake.llm import decontamination
from ticklake.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    find_overlaps,
    mark_contaminated,
)
from ticklake.llm.tables import BENCHMARK
from ticklake.operators.frames import create_small_df
from ticklake.storage.scratch import materialize

BENCHMARK_WORDS = [f"word{i}" for i in range(13)]


def create_benchmark_df(spark, *texts: str | None) -> DataFrame:
    rows = ({"item_id": item_id, "text": text} for item_id, text in enumerate(texts))
    return create_small_df(spark, rows, BENCHMARK.schema)


def overlapping_word_indices(doc_words: list[str], item_words: list[str]) -> set[int]:
    return {
        doc_start + offset
        for doc_start in range(len(doc_words) - 12)
        for item_start in range(len(item_words) - 12)
        if sum(
            a != b
            for a, b in zip(
                doc_words[doc_start : doc_start + 13], item_words[item_start:]
            )
        )
        <= 2
        for offset in range(13)
    }


def test_matches_with_up_to_two_substitutions_but_not_three(spark):
    cases = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    texts = (
        " ".join("x" if i in case else word for i, word in enumerate(BENCHMARK_WORDS))
        for case in cases
    )
    overlaps = find_overlaps(
        create_documents_df(spark, texts),
        create_benchmark_df(spark, " ".join(BENCHMARK_WORDS)),
    )
    expected = [(doc_id, 0, 13) for doc_id, case in enumerate(cases) if len(case) <= 2]
    assert values(overlaps, "doc_id", "first_word", "end_word") == expected


def test_overlaps_match_brute_force_with_saturated_filter_and_shuffle_joins(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_WORDS", 2)
    rng = random.Random(1)
    items = [words(rng, size) for size in (13, 20, 45)]
    texts = []
    for _ in range(60):
        passages = (rng.choice(items)[rng.randrange(6) :] for _ in range(2))
        mutated = [
            mutate_text(rng, passage, rng.randrange(7)).split() for passage in passages
        ]
        texts.append([*mutated[0], *words(rng, rng.randrange(20)), *mutated[1]])
    overlaps = find_overlaps(
        create_documents_df(spark, map(" ".join, texts)),
        create_benchmark_df(spark, *map(" ".join, items)),
    )
    actual = [
        (row.doc_id, row.item_id, word_index)
        for row in overlaps.collect()
        for word_index in range(row.first_word, row.end_word)
    ]
    assert len(actual) > 1000
    assert sorted(actual) == [
        (doc_id, item_id, word_index)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        for word_index in sorted(overlapping_word_indices(text, item))
    ]


def test_handles_edge_case_documents_and_benchmark_items(spark):
    short_item = "one two three four five six seven eight"
    benchmark = create_benchmark_df(
        spark, None, "", "one two", short_item, *[" ".join(BENCHMARK_WORDS)] * 2
    )
    trailing_match_text = "filler " * 200_000 + ",\n".join(BENCHMARK_WORDS).upper()
    texts = [
        None,
        "",
        "one two",
        f"So {short_item}!",
        short_item[:-1],
        trailing_match_text,
        " ".join(BENCHMARK_WORDS[1:]),
    ]
    docs = create_documents_df(
        spark,
        [
            *texts,
            make_document(3, f"So {short_item}!"),
            make_document(None, short_item),
        ],
    )
    overlaps = materialize(find_overlaps(docs, benchmark))

    marked = mark_contaminated(docs, overlaps)
    assert values(
        marked.where("contaminated"), "doc_id", "item_id", "overlap_words"
    ) == [
        (None, 3, 8),
        (3, 3, 8),
        (3, 3, 8),
        (5, 4, 13),
    ]
    assert set(values(marked.where("NOT contaminated"), "n_passages", "item_id")) == {
        (0, None)
    }
    assert values(drop_contaminated(docs, overlaps), "doc_id") == [0, 1, 2, 4, 6]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="No mask survives"):
        SpacedSeeds(masks=("1111111",))
