"""Declarative data quality checks. All rules for a table are evaluated in a single scan."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ticklake.operators.frames import create_small_df

log = logging.getLogger(__name__)


class Rule(NamedTuple):
    """A row-level violation condition and its required columns. Only `not_null` rejects nulls."""

    violated: Column
    columns: Sequence[str]


def column_exists(column: str) -> Rule:
    """Require the column to exist."""
    return Rule(F.lit(False), [column])


def not_null(column: str) -> Rule:
    """Require the column to be non-null."""
    return Rule(F.col(column).isNull(), [column])


def positive(column: str) -> Rule:
    """Require the column to be greater than zero."""
    return Rule(F.col(column) <= 0, [column])


def at_least(column: str, minimum: float) -> Rule:
    """Require the column to be greater than or equal to `minimum`."""
    return Rule(F.col(column) < minimum, [column])


def at_least_column(column: str, other_column: str) -> Rule:
    """Require the column to be greater than or equal to `other_column`."""
    return Rule(F.col(column) < F.col(other_column), [column, other_column])


def one_of(column: str, allowed_values: Sequence) -> Rule:
    """Require the column to be one of `allowed_values`. Strings must match exactly."""
    return Rule(~F.col(column).isin(*allowed_values), [column])


def check_result(name: str, observed: Column, passed: Column) -> Column:
    """Build the result struct for one check in a report."""
    return F.struct(
        F.lit(name).alias("name"), observed.alias("observed"), passed.alias("passed")
    )


def rule_aggregates(df: DataFrame, rules: Mapping[str, Rule]) -> list[Column]:
    """Build one `check_result` aggregate per rule. A rule with a missing column fails all rows."""

    def build_aggregate(name: str, rule: Rule) -> Column:
        if not set(rule.columns) <= set(df.columns):
            return check_result(name, F.count("*"), F.lit(False))
        violation_count = F.count_if(rule.violated)
        return check_result(name, violation_count, violation_count == 0)

    return [build_aggregate(name, rule) for name, rule in rules.items()]


def count_violations(df: DataFrame, rules: Mapping[str, Rule]) -> DataFrame:
    """Count violations, returning one row of `name`, `observed` and `passed` per rule."""
    return df.agg(F.array(*rule_aggregates(df, rules)).alias("all")).select(
        F.inline("all")
    )


def count_duplicate_keys(df: DataFrame, name: str, keys: Sequence[str]) -> DataFrame:
    """Count duplicated values of `keys`, returning one row in the `count_violations` format."""
    duplicate_count = F.count_if(F.col("count") > 1)
    key_counts = df.groupBy(*keys).count()
    return key_counts.agg(
        check_result(name, duplicate_count, duplicate_count == 0).alias("only")
    ).select("only.*")


class ChecksFailed(Exception):
    """Raised when data quality checks fail, to stop downstream processing."""

    def __init__(self, title: str, failed: Sequence[str]):
        super().__init__(f"{title} failed: {', '.join(failed)}")
        self.failed = tuple(failed)


@dataclass(frozen=True)
class Verdict:
    """The results of a check suite, both as a DataFrame and as collected rows."""

    title: str
    report: DataFrame
    checks: tuple[Row, ...]

    @classmethod
    def of(cls, title: str, report: DataFrame) -> "Verdict":
        """Evaluate and log a report with one row per check: name first, plus a `passed` column."""
        checks = tuple(report.collect())
        evaluated_report = create_small_df(
            report.sparkSession, map(Row.asDict, checks), report.schema
        )
        verdict = cls(title, evaluated_report, checks)
        for check in checks:
            log.info("%s: %s", title, check.asDict())
        log.info(
            "%s: %d of %d passed", title, len(checks) - len(verdict.failed), len(checks)
        )
        if verdict.failed:
            log.warning("%s failed: %s", title, ", ".join(verdict.failed))
        return verdict

    @property
    def failed(self) -> tuple[str, ...]:
        """The names of the checks that failed."""
        return tuple(check[0] for check in self.checks if not check.passed)

    def require_passed(self) -> None:
        """Raise `ChecksFailed` unless every check passed."""
        if self.failed:
            raise ChecksFailed(self.title, self.failed)
