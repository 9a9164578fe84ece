"""Token counting, budget checks and truncation based on exact per-prefix token counts.

Truncating a text after its n-th token does not always leave n tokens, and a longer prefix can have
fewer tokens than a shorter one. The prefix table from `bpe_prefixes` gives the count for any prefix
without re-encoding it. Counts exclude special tokens that the tokenizer would add; a special token
that appears literally in the text counts as one token.
"""

import os
from collections.abc import Callable, Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from ticklake.functions.columns import as_column
from ticklake.llm.arrays import Ragged
from ticklake.llm.batches import apply_text_kernel, to_struct_array, text_slices
from ticklake.llm.bpe_prefixes import PrefixCounter

DEFAULT_TOKENIZER = "word_bpe_49k.json"
DEFAULT_BUDGET = 2048

# Larger than the default, because the cost scales with the number of distinct words per slice.
_SLICE_BYTES = 2**20


def count_tokens(
    docs: DataFrame,
    budget: int = DEFAULT_BUDGET,
    tokenizer: str | None = None,
    text: str = "text",
) -> DataFrame:
    """Add `n_bytes`, `n_tokens` and `over_limit` (whether `n_tokens` exceeds `budget`).

    Also adds `fit_chars` and `fit_tokens`, the size of the longest prefix within the budget. All
    counts are 0 for null or empty text. `tokenizer` is a file path that only needs to exist on the
    driver; it defaults to `DEFAULT_TOKENIZER` in `$TOKENIZER_DIR`.
    """
    stats = _token_budget_stats(docs, budget, tokenizer, text)
    return docs.withColumns(
        {
            "n_bytes": F.coalesce(F.octet_length(text), F.lit(0)).cast("long"),
            "n_tokens": stats["n_tokens"],
            "over_limit": stats["n_tokens"] > budget,
            "fit_chars": stats["fit_chars"],
            "fit_tokens": stats["fit_tokens"],
        }
    )


def truncate_to_token_budget(
    docs: DataFrame,
    budget: int = DEFAULT_BUDGET,
    tokenizer: str | None = None,
    text: str = "text",
) -> DataFrame:
    """Truncate each text to its longest prefix of at most `budget` tokens, preserving nulls."""
    length = _token_budget_stats(docs, budget, tokenizer, text)["fit_chars"]
    return docs.withColumn(text, F.left(text, length.cast("int")))


def build_prefix_tables(
    docs: DataFrame,
    tokenizer: str | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return `doc_id` and `prefix_tokens`, the token count of every prefix of the text.

    Element `i` covers the first `i` characters. Once stored, the result can be queried for any
    budget with the native Spark expressions `prefix_token_count` and `longest_prefix_length`.
    """
    prefix_kernel = _make_prefix_table_kernel(docs, tokenizer)
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    schema = StructType([texts.schema["doc_id"]]).add(
        "prefix_tokens", ArrayType(IntegerType())
    )

    def build_partition_tables(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"], _SLICE_BYTES):
                tables = prefix_kernel(batch["text"][row_slice]).to_arrow()
                yield pa.record_batch(
                    [batch["doc_id"][row_slice], tables], schema.names
                )

    return texts.mapInArrow(build_partition_tables, schema)


def prefix_token_count(table: Column | str, n_chars: Column | int) -> Column:
    """Return the token count of the first `n_chars` characters, or of the whole text if shorter."""
    return F.get(table, F.least(F.lit(n_chars), F.size(table) - 1).cast("int"))


def longest_prefix_length(table: Column | str, budget: Column | int) -> Column:
    """Return the length in characters of the longest prefix with at most `budget` tokens."""
    lengths = F.transform(
        as_column(table), lambda count, length: F.when(count <= budget, length)
    )
    return F.array_max(lengths)


class _LazyCounter:
    """Serialized as the tokenizer definition; builds its `PrefixCounter` once per Python worker."""

    def __init__(self, definition: str):
        self._definition = definition

    @cached_property
    def counter(self) -> PrefixCounter:
        return PrefixCounter(self._definition)


def _make_prefix_table_kernel(
    docs: DataFrame, tokenizer: str | None
) -> Callable[[pa.Array], Ragged]:
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    counter_bc = docs.sparkSession.sparkContext.broadcast(
        _LazyCounter(Path(path).read_text("utf-8"))
    )
    return lambda texts: counter_bc.value.counter.tables(texts)


def _token_budget_stats(
    docs: DataFrame, budget: int, tokenizer: str | None, text: str
) -> Column:
    if budget < 0:
        raise ValueError("A budget cannot be negative.")
    prefix_kernel = _make_prefix_table_kernel(docs, tokenizer)

    def compute_stats(texts: pa.Array) -> pa.StructArray:
        tables = prefix_kernel(texts)
        within_budget = np.flatnonzero(tables.values <= budget)
        last_within_budget = within_budget[
            np.searchsorted(within_budget, tables.offsets[1:]) - 1
        ]
        return to_struct_array(
            n_tokens=tables.values[tables.offsets[1:] - 1].astype(np.int64),
            fit_chars=last_within_budget - tables.offsets[:-1],
            fit_tokens=tables.values[last_within_budget].astype(np.int64),
        )

    return apply_text_kernel(
        text,
        compute_stats,
        "n_tokens long, fit_chars long, fit_tokens long",
        _SLICE_BYTES,
    )
