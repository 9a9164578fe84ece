"""Classify a trade's aggressor side from its price relative to the bid and ask.

All features have low cardinality, so one aggregation reduces the training ticks to a few thousand
weighted rows, and the logistic regression iterations never rescan the ticks.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.functions.clock import DAY, floor_time
from ticklake.functions.prices import mid_price, sum_where, traded_volume
from ticklake.functions.validity import SIDES
from ticklake.operators.recency import get_max_timestamp
from ticklake.operators.ticks import clean_ticks, filter_timestamped_ticks
from ticklake.storage.scratch import materialize

# Pseudo-count of quote-rule trades per feature/label group, so sparse data cannot override the rule.
_PRIOR_TRADES = 2


def predict_sides(ticks: DataFrame) -> DataFrame:
    """Predict the side of each clean tick on the latest day, training on the earlier days.

    Falls back to the quote rule (buy if the price is above the mid price) if the training data
    does not contain both sides, or if the rule is clearly more accurate on it than the model.
    """
    day_start = floor_time(
        get_max_timestamp(filter_timestamped_ticks(ticks), "event_time"), DAY
    )
    features_df = clean_ticks(ticks, ["bid", "ask", "side"]).withColumns(
        _feature_columns()
    )
    train_df = features_df.where(
        (F.col("event_time") < day_start) & F.col("side").isin(*SIDES)
    )
    buy_probability = _fit_buy_probability(train_df)
    return features_df.where(F.col("event_time") >= day_start).select(
        "tick_id",
        "symbol",
        "side",
        buy_probability.alias("buy_probability"),
        F.when(buy_probability >= 0.5, "BUY").otherwise("SELL").alias("predicted_side"),
    )


def _feature_columns() -> dict[str, Column]:
    price = F.col("ltp")
    bid = F.col("bid")
    ask = F.col("ask")
    at_quote = (price >= ask).cast("double") - (price <= bid).cast("double")
    mid_offset_bucket = F.coalesce(
        F.rint(10 * F.try_divide(price - mid_price(), ask - bid)), F.lit(0.0)
    )
    log_volume_bucket = F.coalesce(F.floor(F.log10(traded_volume())), F.lit(0))
    return {
        "above_mid": F.when(price > mid_price(), 1.0).otherwise(-1.0),
        "at_quote": at_quote,
        "place_in_quote": F.greatest(
            F.lit(-1.0), F.least(F.lit(1.0), mid_offset_bucket / 5)
        ),
        "size_at_quote": at_quote * log_volume_bucket,
    }


def _fit_buy_probability(labelled_df: DataFrame) -> Column:
    feature_names = list(_feature_columns())
    quote_rule = (F.col("above_mid") > 0).cast("double")
    label = (F.col("side") == "BUY").cast("double").alias("label")
    counts_df = materialize(
        labelled_df.groupBy(*feature_names, label).agg(F.count("*").alias("trades"))
    )
    if counts_df.select("label").distinct().count() < 2:
        return quote_rule

    prior_df = counts_df.select(*feature_names, quote_rule, F.lit(_PRIOR_TRADES))
    train_df = counts_df.union(prior_df).withColumn(
        "features", array_to_vector(F.array(*feature_names))
    )
    model = LogisticRegression(weightCol="trades", regParam=1e-3, tol=1e-4).fit(
        train_df
    )
    weighted_features = (
        F.col(name) * float(weight)
        for name, weight in zip(feature_names, model.coefficients)
    )
    model_probability = 1 / (1 + F.exp(-sum(weighted_features, F.lit(model.intercept))))

    def accuracy(probability: Column) -> Column:
        is_correct = (probability >= 0.5) == (F.col("label") == 1)
        return sum_where(is_correct, "trades") / F.sum("trades")

    accuracy_gain = counts_df.select(
        accuracy(model_probability) - accuracy(quote_rule)
    ).first()[0]
    return model_probability if accuracy_gain > -0.005 else quote_rule
