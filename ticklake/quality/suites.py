"""Data quality suites: the quality gate, the checkpoint on recent ticks, and the model tests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.functions.clock import MINUTE, add_seconds
from ticklake.functions.validity import EXCHANGES, SIDES
from ticklake.operators.frames import union_all
from ticklake.operators.instruments import with_listed_flag
from ticklake.operators.recency import since
from ticklake.quality import rules
from ticklake.quality.rules import Verdict

LOOKBACK_MINUTES = 60

EXIT_PASSED = 0
EXIT_FAILED = 1
EXIT_NO_DATA = 2

REQUIRED_COLUMNS = ("symbol", "ltp", "bid", "ask", "volume", "event_time", "spread")


def run_quality_gate(
    silver: DataFrame, now: Column, lookback_minutes: int = LOOKBACK_MINUTES
) -> Verdict:
    """Check that silver is fresh and no tick violates an invariant before building the marts."""
    recent_count = F.count_if(
        F.col("event_time") > add_seconds(now, -lookback_minutes * MINUTE)
    )
    invariants = {
        "no_null_symbol": rules.not_null("symbol"),
        "no_nonpositive_ltp": rules.positive("ltp"),
        "ask_ge_bid": rules.at_least_column("ask", "bid"),
        "known_exchanges": rules.one_of("exchange", EXCHANGES),
    }
    checks = [
        rules.check_result("rows_present", recent_count, recent_count > 0),
        *rules.rule_aggregates(silver, invariants),
    ]
    report = silver.agg(F.array(*checks).alias("checks")).select(
        F.inline("checks"), _all_passed()
    )
    return Verdict.of(
        "Quality gate", report.toDF("check_name", "observed", "passed", "gate_open")
    )


def checkpoint(
    silver: DataFrame,
    instruments: DataFrame,
    now: Column,
    lookback_minutes: int = LOOKBACK_MINUTES,
) -> Verdict:
    """Run 18 expectations on the last `lookback_minutes` of ticks and report an exit code."""
    ticks = silver
    if "event_time" in silver.columns:
        ticks = since(ticks, "event_time", add_seconds(now, -lookback_minutes * MINUTE))
    if "symbol" in silver.columns:
        ticks = with_listed_flag(ticks, instruments)
    expectations = {
        "symbol not null": rules.not_null("symbol"),
        "ltp not null": rules.not_null("ltp"),
        "event_time not null": rules.not_null("event_time"),
        "ltp positive": rules.positive("ltp"),
        "bid positive": rules.positive("bid"),
        "volume >= 1": rules.at_least("volume", 1),
        "spread non-negative": rules.at_least("spread", 0),
        "side in {BUY,SELL}": rules.one_of("side", SIDES),
        "symbol in known universe": rules.one_of("listed", [True]),
        "exchange in {NSE,BSE}": rules.one_of("exchange", EXCHANGES),
        "ask >= bid": rules.at_least_column("ask", "bid"),
        **{
            f"column present: {column}": rules.column_exists(column)
            for column in REQUIRED_COLUMNS
        },
    }
    results = ticks.agg(
        F.count("*").alias("checked_rows"),
        F.array(*rules.rule_aggregates(ticks, expectations)).alias("checks"),
    )
    is_empty = F.col("checked_rows") == 0
    no_data_result = F.array(
        rules.check_result("no data", F.col("checked_rows"), F.lit(False))
    )
    code = (
        F.when(is_empty, EXIT_NO_DATA)
        .when(_all_passed(), EXIT_PASSED)
        .otherwise(EXIT_FAILED)
    )
    report = results.select(
        "checked_rows",
        F.inline(F.when(is_empty, no_data_result).otherwise(F.col("checks"))),
        code.alias("exit_code"),
    ).select(
        F.col("name").alias("check_name"),
        "checked_rows",
        F.col("observed").alias("bad_rows"),
        "passed",
        "exit_code",
    )
    return Verdict.of("Quality checkpoint", report)


def exit_code(verdict: Verdict) -> int:
    """Return the exit code from a `checkpoint` result."""
    return verdict.checks[0].exit_code


def run_model_tests(
    silver: DataFrame, daily: DataFrame, sectors: DataFrame, volatility: DataFrame
) -> Verdict:
    """Run nine data tests on the silver ticks and the three marts."""
    silver_rules = {
        "silver_symbol_not_null": rules.not_null("symbol"),
        "silver_ltp_not_null": rules.not_null("ltp"),
    }
    daily_rules = {
        "daily_symbol_not_null": rules.not_null("symbol"),
        "daily_event_date_not_null": rules.not_null("event_date"),
        "daily_day_close_not_null": rules.not_null("day_close"),
        "daily_day_volume_range": rules.at_least("day_volume", 0),
    }
    reports = [
        rules.count_violations(silver, silver_rules),
        rules.count_violations(daily, daily_rules),
        rules.count_duplicate_keys(
            daily, "daily_unique_date_symbol", ["event_date", "symbol"]
        ),
        rules.count_violations(
            sectors, {"sector_sector_not_null": rules.not_null("sector")}
        ),
        rules.count_violations(
            volatility, {"volatility_symbol_not_null": rules.not_null("symbol")}
        ),
    ]
    return Verdict.of(
        "Model tests", union_all(reports).toDF("test_name", "failures", "passed")
    )


def _all_passed() -> Column:
    return F.forall("checks", lambda check: check["passed"])
