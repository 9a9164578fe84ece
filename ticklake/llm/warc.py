"""Export web pages as WARC 1.1 archives (ISO 28500), and read pages back from WARC records.

Spark's text writer can only compress an archive as a whole. The fastest gzip level is used because
`warc_normaliser` later recompresses and indexes each record.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.llm.joins import materialize_lookup
from ticklake.llm.warc_normaliser import RECORD_END
from ticklake.storage.scratch import materialize

RESPONSE, REVISIT = "response", "revisit"

# Smaller payloads are not deduplicated, since a revisit record would save no space.
MIN_REVISIT_BYTES = 100

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DIGEST_LABEL = "sha256:"


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    records_per_archive: int = 100_000,
) -> None:
    """Write one record per row (integer `page_id`, `url`, `html`) to a new directory `output_dir`.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the row with the smallest id becomes a response and the
    rest become revisits of it. Null ids sort last, and rows tied for the smallest id are all
    responses. The header for a null id or URL is omitted, and line breaks in URLs are
    percent-encoded.
    """
    payload = F.coalesce("html", F.lit(""))
    payloads_df = pages.select(
        F.col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    duplicates = (
        payloads_df.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    payloads_df = payloads_df.join(
        materialize_lookup(duplicates, extra_bytes=64), "digest", "left"
    )
    writer = payloads_df.select(_build_record(captured_at or datetime.now(UTC))).write
    options = {
        "maxRecordsPerFile": records_per_archive,
        "zlib.compress.level": "BEST_SPEED",
    }
    writer.options(**options).text(output_dir, "gzip", RECORD_END)


def read_pages(records: DataFrame) -> DataFrame:
    """Return `page_id`, `url`, `record_type` and the full `payload` of each response and revisit.

    A revisit takes its payload from the referenced response, whose page id is given in `refers_to`.
    Both columns are null if that response is missing from `records`. Other record types are
    filtered out.
    """
    return resolve_revisits(records, {"payload": F.col("payload")})


def resolve_revisits(
    records: DataFrame, payload_columns: dict[str, Column]
) -> DataFrame:
    """Like `read_pages`, but replace the payload with derived columns to shuffle less data."""
    headers = F.col("headers")
    captures = materialize(
        records.where(headers["warc-type"].isin(RESPONSE, REVISIT)).select(
            headers["warc-page-id"].try_cast("long").alias("page_id"),
            headers["warc-target-uri"].alias("url"),
            headers["warc-type"].alias("record_type"),
            F.coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias(
                "response"
            ),
            *(column.alias(name) for name, column in payload_columns.items()),
        )
    )
    responses = captures.where(F.col("record_type") == RESPONSE)
    revisits = captures.where(F.col("record_type") == REVISIT).drop(*payload_columns)
    referenced_responses = materialize(
        responses.join(revisits.select("response").distinct(), "response")
        .select("response", F.col("page_id").alias("refers_to"), *payload_columns)
        .dropDuplicates(["response"])
    )
    resolved = revisits.join(referenced_responses, "response", "left")
    return responses.unionByName(resolved, allowMissingColumns=True).drop("response")


def _build_record(captured_at: datetime) -> Column:
    is_revisit = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(
        F.col("page_id")
    )
    http_headers = _format_headers(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": F.octet_length("payload"),
        },
    )
    body = F.when(is_revisit, "").otherwise(F.col("payload"))
    url = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    warc_headers = _format_headers(
        "WARC/1.1",
        {
            "WARC-Type": F.when(is_revisit, REVISIT).otherwise(RESPONSE),
            "WARC-Record-ID": _record_id("page_id"),
            "WARC-Date": f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
            "WARC-Target-URI": url,
            "WARC-Page-ID": F.col("page_id"),
            "WARC-Payload-Digest": F.concat(F.lit(_DIGEST_LABEL), "digest"),
            "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
            "WARC-Refers-To": F.when(is_revisit, _record_id("original")),
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": F.octet_length(http_headers) + F.octet_length(body),
        },
    )
    return F.concat(warc_headers, http_headers, body)


def _format_headers(start_line: str, fields: dict[str, Column | str]) -> Column:
    """Format a header block: `start_line`, one line per non-null field, then a blank line."""
    lines = (
        F.concat(F.lit(f"{name}: "), F.lit(value)) for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit(start_line), *lines, F.lit("\r\n"))


def _record_id(page_id: str) -> Column:
    """Build a deterministic name-based UUID, so a revisit can derive its response's record id."""
    name_hash = F.md5(F.concat_ws(" ", page_id, "digest"))
    return F.regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
