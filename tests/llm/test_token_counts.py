"""Tests that compare prefix token count tables with tokenizing each prefix directly."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import SYLLABLES, create_documents_df, prose
from tests.rows import values
from ticklake.llm import token_counts
from ticklake.llm.bpe_prefixes import PrefixCounter

# Contractions, special tokens, combining marks, unusual casing and whitespace, and a recent code point.
EDGE_CASE_FRAGMENTS = [
    *"a e the ing ' s re ll 'S 1 23 ² ! ... <|endoftext|> <|startoftext|> <| |> = 中 文 😀".split(),
    *"éİßΣ가क\u0301\u0323\u0338\u212b\ufe0f\u1100\u1161\u11a8\u094d\u093f\u0958",
    *" \n\t\xa0\u2003\x85\x00\x1c\u200b\U00031350",
]


def read_tokenizer_definition(name: str = token_counts.DEFAULT_TOKENIZER) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


@pytest.fixture(scope="module")
def tokens():
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def test_prefix_counts_match_tokenizer(tokens):
    rng = random.Random(19)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(12)))
        for _ in range(1500)
    ]
    texts += [prose(rng, 60, language) for language in SYLLABLES]
    texts += [
        "a" * 200,
        "!?" * 100,
        "".join(rng.choices("abcdefghij", k=300)),
        " " * 50,
    ]
    prefix_tables = PrefixCounter(read_tokenizer_definition()).tables(pa.array(texts))
    for i, text in enumerate(texts):
        assert prefix_tables[i].tolist() == [
            tokens(text[:end]) for end in range(len(text) + 1)
        ], text


def test_prefix_counts_are_exact_for_long_words(tokens):
    rng = random.Random(21)
    fragments = [fragment for fragment in EDGE_CASE_FRAGMENTS if not fragment.isspace()]
    combining_marks = "\u0301\u0302\u0323\u0338\u0e35\u0e48\u094d\ufe0f\u1161\u11a8"
    texts = [
        "".join(
            fragment + rng.choice(combining_marks)
            for fragment in rng.choices(subset, k=60)
        )
        for subset in (
            rng.sample(fragments, size) for size in [1, 2, 3, 5, len(fragments)] * 6
        )
    ]
    texts += ["ที่นี่" * 30, "a" * 200 + "'s", "!" * 150 + "<|endoftext|>", "İ" * 120]
    # The final combining mark composes with the base letter, across all the intervening marks.
    texts += ["a" + "\u0323" * 120 + "\u0302b"]
    prefix_tables = PrefixCounter(read_tokenizer_definition()).tables(pa.array(texts))
    for i, text in enumerate(texts):
        assert prefix_tables[i].tolist() == [
            tokens(text[:end]) for end in range(len(text) + 1)
        ], text


def test_encoding_cost_is_linear_for_words_with_combining_marks(tokens, monkeypatch):
    counter = PrefixCounter(read_tokenizer_definition())
    encoded_lengths = []
    encode = counter._encode
    monkeypatch.setattr(
        counter,
        "_encode",
        lambda text: encoded_lengths.append(len(text)) or encode(text),
    )
    for word in (
        "ที่นี่" * 300,
        "cafe\u0301" * 300,
        "❤\ufe0f" * 700,
        "a" * 1500 + "'s",
    ):
        encoded_lengths.clear()
        assert counter.tables(pa.array([word]))[0][-1] == tokens(word)
        assert sum(encoded_lengths) < 100 * len(word)


def test_counting_and_truncation_use_longest_prefix_within_budget(spark, tokens):
    texts = [
        None,
        "",
        "short",
        "we are understanding everything today",
        "😀中" * 9,
        "a b c   ",
    ]
    prefix_lengths = [
        max(
            end for end in range(len(text or "") + 1) if tokens((text or "")[:end]) <= 3
        )
        for text in texts
    ]
    assert tokens(texts[3][: prefix_lengths[3] - 3]) > 3
    prefixes = [text and text[:length] for text, length in zip(texts, prefix_lengths)]

    docs_df = create_documents_df(spark, texts).coalesce(1)
    count_rows = (
        token_counts.count_tokens(docs_df, budget=3).orderBy("doc_id").collect()
    )
    assert [row[-5:] for row in count_rows] == [
        (
            len((text or "").encode()),
            tokens(text),
            tokens(text) > 3,
            length,
            tokens(prefix),
        )
        for text, length, prefix in zip(texts, prefix_lengths, prefixes)
    ]
    assert values(
        token_counts.truncate_to_token_budget(docs_df, 3), "doc_id", "text"
    ) == list(enumerate(prefixes))

    result_df = token_counts.build_prefix_tables(docs_df).select(
        "doc_id",
        token_counts.longest_prefix_length("prefix_tokens", 3).alias("length"),
        token_counts.prefix_token_count("prefix_tokens", 10).alias("in_ten"),
    )
    assert [row[1:] for row in values(result_df, *result_df.columns)] == [
        (length, tokens((text or "")[:10]))
        for text, length in zip(texts, prefix_lengths)
    ]


def test_counts_very_long_text_without_truncation(spark, tokens):
    text = f"{prose(random.Random(20), 250_000)} {'<|endoftext|>' * 2000} {'ab' * 1500}"
    counts_df = token_counts.count_tokens(create_documents_df(spark, [text]))
    assert values(counts_df, "n_tokens") == [tokens(text)]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="marked word ends"):
        PrefixCounter(read_tokenizer_definition("byte_bpe_50k.json"))
