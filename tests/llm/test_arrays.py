"""Test flat-array text operations against plain Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as some

from ticklake.llm import arrays
from ticklake.llm.batches import text_slices

TEXTS = some.lists(some.none() | some.text("abAB1é中😀 ,\n\0", max_size=20), max_size=6)


def plain_words(text: str | None) -> list[str]:
    return "".join(
        char if char.isalnum() else " " for char in (text or "").lower()
    ).split()


def hash_words(
    texts: list[str | None], stem_length: int | None = None
) -> arrays.Ragged:
    code_points = arrays.to_code_points(pa.array(texts, pa.string()))
    return arrays.word_hashes(
        arrays.translate(code_points, arrays.folded_alphanumeric), stem_length
    )


def assert_one_to_one(reference: list[list], hashed: arrays.Ragged) -> None:
    assert hashed.sizes.tolist() == [len(row) for row in reference]
    items = [item for row in reference for item in row]
    hashes = hashed.values.tolist()
    assert len(set(zip(items, hashes))) == len(set(items)) == len(set(hashes))


@settings(database=None, deadline=None, derandomize=True)
@given(TEXTS, some.sampled_from([None, 2]))
def test_words_map_one_to_one_to_hashes(texts, stem_length):
    reference = [[word[:stem_length] for word in plain_words(text)] for text in texts]
    assert_one_to_one(reference, hash_words(texts, stem_length))


@settings(database=None, deadline=None, derandomize=True)
@given(TEXTS)
def test_masked_hashes_skip_zero_positions_and_respect_text_boundaries(texts):
    reference = [list(zip(row, row[2:])) for row in map(plain_words, texts)]
    assert_one_to_one(reference, arrays.masked_hashes(hash_words(texts), "101"))


def test_ragged_array_handles_empty_rows_at_any_position():
    ragged = arrays.Ragged.of_sizes(np.array([5, 5, 7, 7]), [0, 3, 0, 1, 0])
    assert ragged.sums().tolist() == [0, 17, 0, 7, 0]
    assert ragged.where(~ragged.repeats()).to_arrow().to_pylist() == [
        [],
        [5, 7],
        [],
        [7],
        [],
    ]


def test_invalid_utf8_decodes_to_replacement_character():
    # Synthetic input with a deliberately invalid UTF-8 byte.
    assert arrays.to_code_points(pa.array([b"a\xff"]))[0].tolist() == [
        32,
        97,
        0xFFFD,
        32,
    ]


def test_slices_cover_all_rows_and_exceed_size_limit_by_at_most_one_text():
    texts = pa.array(["a" * 84] * 50 + ["b" * 5000, None] + ["c" * 84] * 50)
    batches = [texts[row_slice].to_pylist() for row_slice in text_slices(texts, 1000)]
    assert [text for batch in batches for text in batch] == texts.to_pylist()
    assert all(sum(len(text or "") for text in batch[1:]) < 1000 for batch in batches)
