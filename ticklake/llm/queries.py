"""Queries that run each corpus operator on its full input table, given `(spark, data_dir)`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.decontamination import find_overlaps, mark_contaminated
from ticklake.llm.embedding_duplicates import group_similar_vectors
from ticklake.llm.joins import materialize_lookup
from ticklake.llm.language_id import fit_language_model, identify_languages
from ticklake.llm.minhash import MinHash
from ticklake.llm.mixing import mix_sources, compute_sampling_rates
from ticklake.llm.near_duplicates import group_near_duplicates
from ticklake.llm.quality import fit_quality_model, score_quality
from ticklake.llm.tables import BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from ticklake.llm.token_counts import count_tokens
from ticklake.llm.toxicity import fit_toxicity_model, score_toxicity
from ticklake.llm.url_filter import (
    ALLOW,
    BLOCK,
    SITE,
    CONTENT_BLOCKLIST_RULES,
    classify_urls,
    site_rule,
)
from ticklake.llm.warc import resolve_revisits, write_archives
from ticklake.llm.warc_normaliser import (
    CorruptArchiveError,
    normalise_archives,
    read_index,
    read_records,
)
from ticklake.storage.scratch import make_scratch_folder

SITE_RULES = (
    site_rule(BLOCK, "net/"),
    site_rule(ALLOW, "example.net/en/"),
    site_rule(BLOCK, "example.com/de/"),
    site_rule(ALLOW, "org/fr/"),
)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and report the longest overlap."""
    docs = DOCUMENTS.read(spark, data_dir)
    overlaps = find_overlaps(docs, BENCHMARK.read(spark, data_dir))
    return mark_contaminated(docs.select("doc_id"), overlaps)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL by its matching site `rule`, or else by a blocklist `pattern`."""
    classified = classify_urls(
        PAGES.read(spark, data_dir), SITE_RULES + CONTENT_BLOCKLIST_RULES
    )
    is_site_rule = F.col("rule_kind") == SITE
    return classified.select(
        "page_id",
        "host",
        "path",
        F.when(is_site_rule, F.col("rule")).alias("rule"),
        "verdict",
        F.when(~is_site_rule, F.col("rule")).alias("pattern"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding the 25% `held_out` split from training."""
    held_out = _in_fold(2, of=4)
    model = fit_toxicity_model(labelled_documents(spark, data_dir).where(~held_out))
    scored = score_toxicity(DOCUMENTS.read(spark, data_dir), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a Jaccard threshold of 0.85."""
    minhash = MinHash(shingle_words=3, threshold=0.85)
    return group_near_duplicates(DOCUMENTS.read(spark, data_dir), minhash)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% `held_out` split from training."""
    docs = DOCUMENTS.read(spark, data_dir)
    held_out = _in_fold(2, of=4)
    predictions = identify_languages(docs, fit_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its text bytes."""
    docs = DOCUMENTS.read(spark, data_dir)
    return mix_sources(docs, compute_sampling_rates(docs, size=F.octet_length("text")))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and report how much fits in 2,048 tokens."""
    counts = count_tokens(DOCUMENTS.read(spark, data_dir))
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", "over_limit", "fit_chars", "fit_tokens"
    )


def embedding_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's matches and duplicate group at a cosine threshold of 0.9."""
    return group_similar_vectors(EMBEDDINGS.read(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, excluding the 20% `held_out` split from training."""
    held_out = _in_fold(0, of=5)
    model = fit_quality_model(labelled_documents(spark, data_dir).where(~held_out))
    scored = score_quality(DOCUMENTS.read(spark, data_dir), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives, normalise the archives and read the pages back by index."""
    export_dir = make_scratch_folder(spark, "exported")
    normalised_dir = make_scratch_folder(spark, "normalised")
    write_archives(PAGES.read(spark, data_dir), export_dir)
    if (
        failure := normalise_archives(spark, export_dir, normalised_dir)
        .dropna(subset="error")
        .first()
    ):
        raise CorruptArchiveError(f"{failure.source}: {failure.error}")
    payload_columns = {
        "payload_bytes": F.octet_length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    pages = resolve_revisits(
        read_records(read_index(spark, normalised_dir)), payload_columns
    )
    return pages.select("page_id", *payload_columns, "record_type", "refers_to")


def labelled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join documents to their `quality` and `toxic` labels, which are null if unknown."""
    labels = materialize_lookup(LABELS.read(spark, data_dir))
    return DOCUMENTS.read(spark, data_dir).join(labels, "doc_id", "left")


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
