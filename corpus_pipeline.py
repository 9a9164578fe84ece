"""Five-stage pipeline that turns raw documents into a shuffled training mix.

Each stage consumes the previous stage's output. The four filter stages pass retained rows through
unchanged, including extra columns, and empty input produces empty output. Models are trained on
the stored tables in `sf_dir`, so they are not affected by upstream filtering.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.decontamination import drop_contaminated, find_overlaps
from ticklake.llm.language_id import fit_language_model, filter_by_language
from ticklake.llm.mixing import mix_sources, compute_sampling_rates
from ticklake.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from ticklake.llm.quality import fit_quality_model, filter_by_quality
from ticklake.llm.queries import labelled_documents
from ticklake.llm.tables import BENCHMARK, DOCUMENTS
from ticklake.session import build_session
from ticklake.storage.scratch import materialize


def in_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents likely to be in a corpus language. Texts with no letters are dropped."""
    return filter_by_language(docs, fit_language_model(DOCUMENTS.read(spark, sf_dir)))


def of_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality classifier, or all of them if there are no labels."""
    return filter_by_quality(docs, fit_quality_model(labelled_documents(spark, sf_dir)))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of 5-word shingles, keeping each group's lowest ID.

    Duplicate rows are reduced to one. Rows with a null ID or no words are never deduplicated.
    """
    return drop_near_duplicates(docs, group_near_duplicates(docs))


def without_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match a 13-word benchmark passage with up to two substitutions."""
    return drop_contaminated(docs, find_overlaps(docs, BENCHMARK.read(spark, sf_dir)))


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its text bytes.

    Null is treated as a separate source. Adds or overwrites `copy_no` and `shuffle_key`.
    """
    return mix_sources(docs, compute_sampling_rates(docs, size=F.octet_length("text")))


STAGES = [
    ("language_id", in_known_language),
    ("quality_classifier", of_good_quality),
    ("minhash_near_dedup", without_near_duplicates),
    ("decontamination", without_benchmark_passages),
    ("source_mixing", mixed_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, materializing intermediate results as Parquet in the shared directory.

    The caller writes the final mix, because reading it back would lose its row order.
    """
    *filter_stages, mix_stage = (stage for _, stage in STAGES)
    docs = DOCUMENTS.read(spark, sf_dir)
    for stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return mix_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument(
        "--output", required=True, help="new Parquet folder for the mix"
    )
    args = parser.parse_args()
    mix = run(build_session("corpus pipeline"), args.data)
    mix.write.parquet(args.output)
