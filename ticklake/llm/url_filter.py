"""Allow or block URLs using rules indexed by their rarest literal token.

A token is a run of ASCII letters and digits. Each rule lists tokens that every matching URL must
contain, and is indexed by the one that occurs in the fewest URLs of the corpus. A join on token
finds each URL's few candidate rules, and only their regular expressions are evaluated. The cost per
URL is therefore nearly independent of the number of rules.

Rules are matched against a URL's address: its host (ASCII-lowercased), path and query.
"""

import re
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticklake.llm.joins import with_lookup_columns
from ticklake.operators.frames import create_small_df
from ticklake.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"
SITE, PATTERN = "site", "pattern"

# Added to every URL's tokens as the join key for rules that have no literal token.
_MATCH_ALL_TOKEN = ""

_ALPHANUMERIC = "A-Za-z0-9"
_WILDCARDS = {"*": ".*", "^": rf"(?:\A|[^{_ALPHANUMERIC}]|\z)"}
_RULE_SCHEMA = "rank int, kind string, name string, verdict string, regex string, tokens array<string>"


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks addresses that match a Java `regex`. Each must contain all `tokens`."""

    kind: str
    name: str
    verdict: str
    regex: str
    tokens: tuple[str, ...]

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"Rule {self.name} neither allows nor blocks: {self.verdict}"
            )


def site_rule(verdict: str, site: str) -> UrlRule:
    """Build a rule for a host, its subdomains and an optional path prefix: `example.org/en/`."""
    host, slash, path = site.partition("/")
    host = host.translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    path_regex = re.escape(slash + path) if slash else r"(?:[/?]|\z)"
    regex = rf"\A(?:[^/?]*\.)?{re.escape(host)}{path_regex}"
    return UrlRule(
        SITE, site, verdict, regex, _extract_complete_tokens(f".{host}/{path}")
    )


def pattern_rule(verdict: str, pattern: str) -> UrlRule:
    """Build a rule that matches `pattern` anywhere in the address, ignoring ASCII case.

    `*` matches any text, and `^` matches a token separator or the start or end of the address.
    """
    regex = "".join(
        _WILDCARDS.get(char) or re.escape(char) for char in pattern.strip("*")
    )
    return UrlRule(
        PATTERN, pattern, verdict, f"(?is){regex}", _extract_complete_tokens(pattern)
    )


def _extract_complete_tokens(pattern: str) -> tuple[str, ...]:
    """Return the tokens in `pattern` that have a separator on both sides.

    A run at either end of the pattern or next to a `*` may be only part of a URL token.
    """
    separator = f"[^*{_ALPHANUMERIC}]"
    tokens = re.findall(f"(?<={separator})[{_ALPHANUMERIC}]+(?={separator})", pattern)
    return tuple(token.lower() for token in tokens)


# URL patterns typical of gambling, adult, pharmacy, advertising and spam sites.
CONTENT_BLOCKLIST_RULES = tuple(
    pattern_rule(BLOCK, pattern)
    for pattern in (
        *("^casino^", "^poker^", "^betting^", "^free^bets^"),
        *("^porn^", "^xxx^", "^adult^x", "^escorts^"),
        *("^viagra^", "^cheap^pills^"),
        *("^ads^track", "^adserver^", "^popunder^"),
        *("^spam^farm^", "^link^farm^", "^buy^*followers^"),
    )
)


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], url: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add `host`, `path`, the best matching `rule` with its `rule_kind`, and the `verdict`.

    The longest matching site rule takes precedence, with pattern rules as the fallback. Ties are
    broken by allow over block, then by name. If no rule matches, `rule` and `rule_kind` are null
    and the verdict is `default`. A URL that is null or lacks `://` has an empty host and path.
    """
    address = _normalise_url(F.col(url))
    addresses = materialize(pages.select(address.alias("address")).distinct())
    best_rule = F.min(F.struct("rank", "kind", "name", "verdict"))
    decisions = (
        _explode_tokens(addresses)
        .join(materialize(index_rules(addresses, rules)), "token")
        .where(F.regexp_like("address", "regex"))
        .groupBy("address")
        .agg(best_rule.alias("rule"))
    )
    return with_lookup_columns(
        pages,
        address,
        materialize(decisions),
        lambda decision: {
            "host": F.regexp_extract(address, r"\A[^/?]*", 0),
            "path": F.regexp_extract(address, r"\A[^/?]*([^?]*)", 1),
            "rule": decision["rule"]["name"],
            "rule_kind": decision["rule"]["kind"],
            "verdict": F.coalesce(decision["rule"]["verdict"], F.lit(default)),
        },
    )


def index_rules(addresses: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return each rule with its precedence `rank` and its least frequent `token` in `addresses`."""
    ranked_rules = (
        asdict(rule) | {"rank": rank, "tokens": rule.tokens or (_MATCH_ALL_TOKEN,)}
        for rank, rule in enumerate(sorted(rules, key=_precedence))
    )
    rules_df = create_small_df(
        addresses.sparkSession, ranked_rules, StructType.fromDDL(_RULE_SCHEMA)
    )
    rule_tokens = rules_df.withColumn("token", F.explode("tokens"))
    frequencies = (
        _explode_tokens(addresses)
        .join(rule_tokens, "token", "semi")
        .groupBy("token")
        .count()
    )
    sort_key = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    return (
        rule_tokens.join(frequencies, "token", "left")
        .groupBy("rank", "kind", "name", "verdict", "regex")
        .agg(F.min_by("token", sort_key).alias("token"))
    )


def _precedence(rule: UrlRule) -> tuple:
    return -len(rule.name) if rule.kind == SITE else 1, rule.verdict != ALLOW, rule.name


def _normalise_url(url: Column) -> Column:
    host, path_and_query = (
        F.regexp_extract(url, "://([^/?#]*)([^#]*)", group) for group in (1, 2)
    )
    return F.concat_ws(
        "", F.translate(host, ascii_uppercase, ascii_lowercase), path_and_query
    )


def _explode_tokens(addresses: DataFrame) -> DataFrame:
    lowercased = F.translate("address", ascii_uppercase, ascii_lowercase)
    tokens = F.array_union(
        F.split(lowercased, f"[^{_ALPHANUMERIC}]+"), F.array(F.lit(_MATCH_ALL_TOKEN))
    )
    return addresses.withColumn("token", F.explode(tokens))
