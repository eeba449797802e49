"""DuckDB queries for the corpus jobs that can be expressed in SQL. They expect views named after the tables."""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP = f"""
WITH items AS (SELECT item_id, {_WORDS_SQL} AS words FROM benchmark),
windows AS (
    SELECT DISTINCT item_id, least(len(words), 10) AS width, array_to_string(words[start:start + 9], ' ') AS passage
    FROM items, unnest(range(1, greatest(len(words) - 9, 1) + 1)) AS starts(start)
    WHERE len(words) > 0),
docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
passages AS (
    SELECT doc_id, width, unnest(starts) AS start,
        unnest(list_transform(starts, lambda start: array_to_string(words[start:start + width - 1], ' '))) AS passage
    FROM (SELECT *, range(1, len(words) - width + 2) AS starts FROM docs, (SELECT DISTINCT width FROM windows))),
hits AS (
    SELECT doc_id, CAST(item_id AS VARCHAR) AS item, unnest(range(start, start + width)) AS word
    FROM passages JOIN windows USING (width, passage)),
found AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN found USING (doc_id)
"""

ARCHIVED_PAGES = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
judged AS (
    SELECT *, max(page_id) OVER (PARTITION BY payload) AS response_id,
        CAST(CAST(unhex(sha1(payload)) AS BIT) AS VARCHAR) AS bits
    FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(list_transform(
        range(1, 160, 5),
        lambda start: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[CAST('0b' || bits[start:start + 4] AS INTEGER) + 1]), '')
        AS payload_digest,
    if(page_id = response_id, 'response', 'revisit') AS record_type,
    nullif(response_id, page_id) AS refers_to
FROM judged
"""
