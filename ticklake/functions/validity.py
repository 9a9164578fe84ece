"""Tick validation rules shared by streaming jobs, replays and audits."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

EXCHANGES = ("NSE", "BSE")
SIDES = ("BUY", "SELL")


def _validation_rules() -> dict[str, Column]:
    """Return the conditions a valid tick must satisfy, keyed by rejection reason."""
    return {
        "null_symbol": F.col("symbol").isNotNull(),
        "bad_ltp": F.col("ltp") > 0,
        "bad_bid": F.col("bid") > 0,
        "null_ask": F.col("ask").isNotNull(),
        "crossed_quote": F.col("ask") >= F.col("bid"),
    }


def is_valid() -> Column:
    """Return true for a tick with a symbol, a positive price and a positive, uncrossed quote."""
    return reduce(and_, _validation_rules().values())


def rejection_reason() -> Column:
    """Return the reason for the first failed validation rule, or null if the tick is valid."""
    return F.coalesce(
        *(
            F.when(~condition.eqNullSafe(True), reason)
            for reason, condition in _validation_rules().items()
        )
    )
