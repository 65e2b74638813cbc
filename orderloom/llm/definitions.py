"""DuckDB reference queries for the reports with exact results. They are not designed to scale."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_no, doc_id, item_id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT doc_id, NULL AS item_id, false AS is_item, text FROM documents
        UNION ALL SELECT NULL, CAST(item_id AS VARCHAR), true, text FROM benchmark
    )
), item_windows AS (
    SELECT item_id, width, array_to_string(words[start : start + width - 1], ' ') AS passage
    FROM (
        SELECT item_id, words, least(len(words), 10) AS width, unnest(range(1, greatest(len(words) - 8, 2))) AS start
        FROM texts WHERE is_item AND len(words) > 0
    )
), text_windows AS (
    SELECT text_no, width, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([array_to_string(words[i : i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM texts, (SELECT DISTINCT width FROM item_windows) WHERE NOT is_item
), hits AS (
    SELECT text_no, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (
        SELECT text_no, item_id, unnest(range(start, start + width)) AS word
        FROM text_windows JOIN item_windows USING (width, passage)
    )
    GROUP BY text_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (text_no) WHERE NOT is_item
"""

DEDUPLICATED_SUBSTRINGS = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_no, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT text_no, doc_id, unnest(range(1, len(words) - 11)) AS start,
        unnest([array_to_string(words[i : i + 12], ' ') FOR i IN range(1, len(words) - 11)]) AS passage
    FROM texts
), removed AS (
    SELECT DISTINCT text_no, unnest(range(start, start + 13)) AS place
    FROM (SELECT * FROM windows QUALIFY min(doc_id) OVER (PARTITION BY passage) < doc_id)
), kept AS (
    SELECT text_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT text_no, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS place FROM texts)
    ANTI JOIN removed USING (text_no, place)
    GROUP BY text_no
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (text_no)
"""

NEAR_DUPLICATES = r"""
WITH RECURSIVE texts AS (
    SELECT row_number() OVER () AS text_no, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), sets AS MATERIALIZED (
    SELECT text_no, doc_id, CASE
        WHEN len(words) < 2 THEN words
        ELSE list_distinct([words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))])
    END AS shingles
    FROM texts
), members AS (
    SELECT text_no, doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT one.doc_id AS source, other.doc_id AS target
    FROM members one JOIN members other ON one.shingle = other.shingle AND one.doc_id <> other.doc_id
    GROUP BY one.text_no, one.doc_id, one.size, other.text_no, other.doc_id, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
), reachable AS (
    SELECT source, target FROM links
    UNION SELECT reachable.source, links.target FROM reachable JOIN links ON reachable.target = links.source
)
SELECT doc_id, len(shingles) AS n_shingles, least(doc_id, lowest) AS component_id,
    coalesce(doc_id <= lowest, true) AS kept
FROM sets LEFT JOIN (SELECT source AS doc_id, min(target) AS lowest FROM reachable GROUP BY source) USING (doc_id)
"""
