"""DuckDB SQL versions of the corpus queries that can be fully expressed in SQL."""

_ASCII_LOWER = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

# Connected components. Expects the edges `links(a, b)` in both directions and defines
# `roots(id, root)`, which maps each linked id to the smallest id in its component.
_COMPONENT_ROOTS_CTE = """
reach(id, other) AS (
    SELECT a, least(a, b) FROM links
    UNION
    SELECT links.a, reach.other FROM links JOIN reach ON links.b = reach.id
),
roots AS (SELECT id, min(other) AS root FROM reach GROUP BY id)"""

URL_VERDICTS = f"""
WITH parts AS (
    SELECT page_id,
        coalesce({_ASCII_LOWER.format("regexp_extract(url, '://([^/?#]*)', 1)")}, '') AS host,
        coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path,
        ' ' || regexp_replace(lower(regexp_extract(url, '://([^#]*)', 1)), '[^a-z0-9]', ' ', 'g')
            || ' ' AS tokens
    FROM pages
),
sites(host, path, verdict) AS (VALUES
    ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
    ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
),
patterns AS (SELECT unnest([
    '^casino^', '^poker^', '^betting^', '^free^bets^', '^porn^', '^xxx^', '^adult^x', '^escorts^',
    '^viagra^', '^cheap^pills^', '^ads^track', '^adserver^', '^popunder^', '^spam^farm^',
    '^link^farm^', '^buy^*followers^'
]) AS pattern),
judged AS (
    SELECT page_id, parts.host, parts.path,
        arg_max(sites.host || sites.path, length(sites.host || sites.path)) AS rule,
        arg_max(sites.verdict, length(sites.host || sites.path)) AS by_site,
        min(pattern) AS pattern
    FROM parts
    LEFT JOIN sites
        ON ends_with('.' || parts.host, '.' || sites.host) AND starts_with(parts.path, sites.path)
    LEFT JOIN patterns ON tokens LIKE '%' || translate(pattern, '^*', ' %') || '%'
    GROUP BY ALL
)
SELECT page_id, host, path, rule,
    coalesce(by_site, if(pattern IS NULL, 'allow', 'block')) AS verdict,
    if(rule IS NULL, pattern, NULL) AS pattern
FROM judged
"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_ASCII_LOWER.format("text")}, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
),
shingles AS (
    SELECT DISTINCT doc_id,
        concat_ws(' ', word, lead(word) OVER in_text, lead(word, 2) OVER in_text) AS shingle
    FROM placed
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 2, 1)
),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y ON x.shingle = y.shingle AND x.doc_id <> y.doc_id
    GROUP BY ALL
),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON a = x.doc_id JOIN sizes y ON b = y.doc_id
    WHERE 100 * shared.n >= 85 * (x.n + y.n - shared.n)
),{_COMPONENT_ROOTS_CTE}
SELECT doc_id, coalesce(n, 0) AS n_shingles, coalesce(root, doc_id) AS component_id,
    doc_id = component_id AS kept
FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN roots ON doc_id = id
"""

EMBEDDING_DUPLICATE_GROUPS = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
),
links AS (
    SELECT x.vec_id AS a, y.vec_id AS b
    FROM usable x JOIN usable y ON len(x.vector) = len(y.vector) AND x.vec_id <> y.vec_id
    WHERE list_cosine_similarity(x.vector, y.vector) >= 0.9
),
degrees AS (SELECT a, count(*) AS n FROM links GROUP BY a),{_COMPONENT_ROOTS_CTE}
SELECT vec_id, coalesce(n, 0) AS n_links, coalesce(root, vec_id) AS component_id,
    vec_id = component_id AS kept
FROM embeddings LEFT JOIN degrees ON vec_id = a LEFT JOIN roots ON vec_id = id
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest,
        nullif(min(page_id) OVER (PARTITION BY html), page_id) AS earlier
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
    if(payload_bytes >= 100 AND earlier IS NOT NULL, 'revisit', 'response') AS record_type,
    if(record_type = 'revisit', earlier, NULL) AS refers_to
FROM payloads
"""
