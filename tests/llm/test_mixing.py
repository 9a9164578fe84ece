"""Test Poisson resampling against the theoretical distribution and target source weights."""

import math

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import make_document, create_documents_df
from tests.rows import values
from ticklake.llm.mixing import mix_sources, poisson_quantile, compute_sampling_rates
from ticklake.session import settings


@pytest.fixture(scope="module")
def docs(spark):
    source = F.when(F.col("id") < 16_000, "web").when(F.col("id") < 20_000, "books")
    return spark.range(21_000).select(
        F.col("id").alias("doc_id"), F.lit("text").alias("text"), source.alias("source")
    )


def reference_poisson_quantile(mean: float, probability: float) -> int:
    count, cdf = 0, math.exp(-mean)
    while cdf <= probability:
        count += 1
        cdf += math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
    return count


def test_poisson_quantiles_match_reference(spark):
    means = (0.0, 1e-9, 0.3, 1.0, 7.5, 120.0, 5000.0)
    probabilities = (1e-9, 0.2, 0.5, 0.9, 0.99999)
    cases = [(mean, probability) for mean in means for probability in probabilities]
    df = spark.createDataFrame(cases, "mean double, probability double")
    counts = df.withColumn(
        "count", poisson_quantile(F.col("mean"), F.col("probability"))
    )
    assert values(counts, *counts.columns) == [
        (*case, reference_poisson_quantile(*case)) for case in cases
    ]


def test_mix_matches_target_weights_and_drops_unlisted_sources(docs, no_broadcasts):
    rates = compute_sampling_rates(docs, {"web": 1, "books": 3, "absent": 9}, epochs=2)
    assert values(rates, "source", "weight", "rate") == [
        (None, 0, 0),
        ("books", 0.75, 7.875),
        ("web", 0.25, 0.65625),
    ]
    copy_counts = mix_sources(docs, rates).groupBy("source", "doc_id")
    copy_counts = copy_counts.agg(
        F.count("*").alias("n"), F.max("copy_no").alias("last")
    ).toPandas()
    source_counts = copy_counts.groupby("source")["n"].sum().to_dict()
    assert source_counts == pytest.approx({"books": 31_500, "web": 10_500}, rel=0.03)
    assert copy_counts.query("source == 'books'")["n"].var() == pytest.approx(
        7.875, rel=0.1
    )
    assert copy_counts["n"].equals(copy_counts["last"].astype("int64"))


def test_default_weights_are_proportional_to_sqrt_of_source_size(docs):
    weights = dict(values(compute_sampling_rates(docs), "source", "weight"))
    assert weights == pytest.approx({None: 1 / 7, "books": 2 / 7, "web": 4 / 7})


def test_row_order_is_shuffled_and_depends_only_on_seed(spark, docs):
    rates = compute_sampling_rates(docs)
    mixed = mix_sources(docs, rates).toPandas()
    assert mixed["shuffle_key"].is_monotonic_increasing
    assert abs(mixed["doc_id"].corr(mixed["shuffle_key"])) < 0.03
    assert (mixed["doc_id"].diff() == 0).sum() < 10
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert mix_sources(docs.repartition(5), rates).toPandas().equals(mixed)
    assert not mix_sources(docs, rates, seed=1).toPandas().equals(mixed)


def test_zero_size_source_is_not_sampled(spark):
    rows = [
        make_document(1, None, source="void"),
        make_document(2, "", source="void"),
        make_document(None, "abc"),
    ]
    rates = compute_sampling_rates(
        create_documents_df(spark, rows), epochs=50, size=F.length("text")
    )
    assert values(rates, "source", "rate") == [("void", 0), ("web", 50)]
    assert set(
        values(mix_sources(create_documents_df(spark, rows), rates), "text")
    ) == {"abc"}


def test_rejects_negative_weights(docs):
    with pytest.raises(ValueError, match="cannot be negative"):
        compute_sampling_rates(docs, {"web": -1})
