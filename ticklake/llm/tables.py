"""Input table schemas for the corpus queries."""

from pyspark.sql.types import (
    ArrayType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

from ticklake.sources.inputs import InputTable

DOCUMENTS = InputTable(
    "documents",
    StructType()
    .add("doc_id", LongType())
    .add("text", StringType())
    .add("lang", StringType())
    .add("source", StringType())
    .add("n_chars", LongType()),
)
LABELS = InputTable(
    "labels",
    StructType()
    .add("doc_id", LongType())
    .add("quality", IntegerType())
    .add("toxic", IntegerType()),
)
BENCHMARK = InputTable(
    "benchmark", StructType().add("item_id", LongType()).add("text", StringType())
)
PAGES = InputTable(
    "pages",
    StructType()
    .add("page_id", LongType())
    .add("url", StringType())
    .add("html", StringType()),
)
EMBEDDINGS = InputTable(
    "embeddings",
    StructType().add("vec_id", LongType()).add("embedding", ArrayType(FloatType())),
)

CORPUS_TABLES = (DOCUMENTS, LABELS, BENCHMARK, PAGES, EMBEDDINGS)
