"""Mix sources to target weights by Poisson resampling.

A source's sampling rate is the mean number of copies per document needed to reach its weight. Each
document's copy count is drawn from a Poisson distribution with that mean, by evaluating the inverse
CDF at a hash of the document. Documents are sampled independently, so sources can be of any size
and task retries are deterministic.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.llm.joins import with_lookup_columns
from ticklake.session import get_shuffle_partitions
from ticklake.storage.scratch import materialize

# Counts more than this many standard deviations from the mean have probability below 2**-53.
_TAIL_STDDEVS = 9


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    source: str = "source",
    size: Column | None = None,
) -> DataFrame:
    """Return the `size`, target `weight` and sampling `rate` of each `source`, including null.

    `weights` are relative, and unlisted sources get weight 0. They default to source size raised
    to `1 / temperature`, which upsamples small sources. `size` measures each document, such as its
    token count, and defaults to 1. The target output size is `epochs` times the input size. The
    weight of missing or zero-size sources is redistributed to the others.
    """
    if (
        epochs < 0
        or temperature <= 0
        or any(weight < 0 for weight in (weights or {}).values())
    ):
        raise ValueError(
            "Weights and epochs cannot be negative, and the temperature is positive."
        )
    doc_size = (
        F.lit(1.0) if size is None else F.greatest(size.cast("double"), F.lit(0.0))
    )
    if weights is None:
        raw_weight = F.pow("size", 1 / temperature)
    else:
        names = F.lit(list(weights))
        values = F.lit([float(value) for value in weights.values()])
        weight_map = F.map_from_arrays(
            names.cast("array<string>"), values.cast("array<double>")
        )
        raw_weight = F.try_element_at(weight_map, F.col("source"))
    source_stats = materialize(
        docs.groupBy(F.col(source).alias("source"))
        .agg(F.sum(doc_size).alias("size"))
        .withColumn(
            "wanted", F.coalesce(F.when(F.col("size") > 0, raw_weight), F.lit(0.0))
        )
    )
    total_size, total_weight = source_stats.agg(F.sum("size"), F.sum("wanted")).first()
    weight = F.col("wanted") / (total_weight or 1.0)
    rate = F.coalesce(
        F.try_divide(weight * (epochs * (total_size or 0.0)), "size"), F.lit(0.0)
    )
    return source_stats.select(
        "source", "size", weight.alias("weight"), rate.alias("rate")
    )


def mix_sources(
    docs: DataFrame,
    rates: DataFrame,
    seed: int = 0,
    source: str = "source",
    key_columns: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Resample rows at the per-source rates from `compute_sampling_rates` and shuffle the result.

    Adds a 1-based `copy_no` and a `shuffle_key` in [0, 1), by which the result is globally sorted.
    Rows of a source with equal `key_columns` get the same copy count and shuffle keys.
    """
    with_copy_counts = with_lookup_columns(
        docs,
        source,
        rates.select("source", "rate"),
        lambda lookup: {
            "copy_no": poisson_quantile(
                F.coalesce(lookup["rate"], F.lit(0.0)),
                _hash_to_uniform(F.lit(seed), *key_columns),
            )
        },
    )
    copy_numbers = F.when(F.col("copy_no") > 0, F.sequence(F.lit(1), "copy_no"))
    copies = with_copy_counts.withColumn("copy_no", F.explode(copy_numbers))
    copies = copies.withColumn(
        "shuffle_key", _hash_to_uniform(F.lit(seed), *key_columns, "copy_no")
    )
    # The keys are uniform, so equal-width range partitions avoid a sampling pass to find bounds.
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    partition_id = F.floor(F.col("shuffle_key") * num_partitions).cast("int")
    return copies.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        "shuffle_key"
    )


def poisson_quantile(mean: Column, probability: Column) -> Column:
    """Return the smallest count whose cumulative Poisson probability exceeds `probability`.

    Terms are summed relative to the first non-negligible count and then normalised. Starting from
    `exp(-mean)` instead would underflow for a mean above 745.
    """
    min_count = F.greatest(F.floor(mean - _TAIL_STDDEVS * F.sqrt(mean)), F.lit(0))
    counts = F.sequence(
        min_count + 1, F.ceil(mean + _TAIL_STDDEVS * F.sqrt(mean)) + 2 * _TAIL_STDDEVS
    )

    def sum_terms(limit: Column) -> Column:
        """Accumulate terms until their total exceeds `limit`."""

        def add_term(acc: Column, count: Column) -> Column:
            term = acc["term"] * mean / count
            next_acc = _partial_sum(count, term, acc["total"] + term)
            return F.when(acc["total"] <= limit, next_acc).otherwise(acc)

        return F.aggregate(
            counts, _partial_sum(min_count, F.lit(1.0), F.lit(1.0)), add_term
        )

    # Pass the limit through `transform` so it is evaluated once rather than at every step.
    limit = F.array(probability * sum_terms(F.lit(float("inf")))["total"])
    return F.transform(limit, sum_terms)[0]["count"].cast("int")


def _partial_sum(count: Column, term: Column, total: Column) -> Column:
    return F.struct(count.alias("count"), term.alias("term"), total.alias("total"))


def _hash_to_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)
