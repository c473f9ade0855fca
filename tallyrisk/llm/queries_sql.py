"""DuckDB implementations of the corpus queries that can be expressed in SQL."""

BOILERPLATE_REMOVAL_SQL = """
WITH pages_of_sites AS MATERIALIZED (
    SELECT row_number() OVER () AS page, *, string_split(nullif(text, ''), chr(10)) AS lines FROM documents
), page_lines AS (
    SELECT page, source, line, place, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM (SELECT page, source, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM pages_of_sites)
), boilerplate AS (
    SELECT source, content
    FROM page_lines JOIN (SELECT source, count(*) AS site_pages FROM documents GROUP BY source) USING (source)
    WHERE content <> ''
    GROUP BY source, content, site_pages
    HAVING count(DISTINCT page) >= 5 AND count(DISTINCT page) / site_pages > 0.02
), remaining AS (
    SELECT page, string_agg(line, chr(10) ORDER BY place) AS kept, count(*) AS n_kept
    FROM page_lines ANTI JOIN boilerplate USING (source, content) GROUP BY page
)
SELECT doc_id, source, CASE WHEN text IS NOT NULL THEN coalesce(kept, '') END AS text,
       coalesce(len(lines), 0) AS n_lines, n_lines - coalesce(n_kept, 0) AS n_lines_removed
FROM pages_of_sites LEFT JOIN remaining USING (page)
"""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP_SQL = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS document, doc_id, {_WORDS_SQL} AS words FROM documents
), item_windows AS (
    SELECT item_id, width,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 13) AS width FROM benchmark) WHERE width > 0
), places AS (
    SELECT document, place, word,
           list(word) OVER (PARTITION BY document ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM (SELECT document, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
), text_windows AS (
    SELECT document, place, width, array_to_string(ahead[1:width], ' ') AS phrase
    FROM places JOIN (SELECT DISTINCT width FROM item_windows) ON width <= len(ahead)
), hits AS (
    SELECT document, count(DISTINCT hit) AS hit_words, count(DISTINCT item_id) AS items,
           string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS item_list
    FROM (SELECT document, item_id, unnest(range(place, place + width)) AS hit
          FROM text_windows JOIN item_windows USING (phrase, width))
    GROUP BY document
)
SELECT doc_id, len(words) AS n_words, coalesce(hit_words, 0) AS n_hit, coalesce(items, 0) AS n_items,
       sha256(coalesce(item_list, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (document)
"""
