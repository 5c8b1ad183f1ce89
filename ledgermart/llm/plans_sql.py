"""What two of the ready-made runs return, stated plainly in DuckDB's SQL. The tests compare the two."""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), firsts AS (
    SELECT *, min(page_id) OVER (PARTITION BY payload_digest) AS first_id FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
    if(payload_bytes >= 100 AND page_id IS DISTINCT FROM first_id, 'revisit', 'response') AS record_type,
    if(record_type = 'revisit', first_id, NULL) AS refers_to
FROM firsts
"""

DOCUMENTS_WITHOUT_BOILERPLATE = r"""
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS page, count(*) OVER (PARTITION BY source) AS pages, source, text
    FROM (SELECT DISTINCT source, text FROM documents)
), lines AS (
    SELECT page, pages, source, line, place, trim(line, ' ' || chr(9) || chr(13)) AS bare
    FROM numbered, unnest(string_split(text, chr(10))) WITH ORDINALITY AS split(line, place)
), counted AS MATERIALIZED (
    SELECT *, count(DISTINCT page) OVER (PARTITION BY source, bare) AS holders,
        bare <> '' AND holders >= 5 AND holders / pages > 0.02 AS frequent,
        place = min(place) OVER (PARTITION BY page, bare) AS is_first
    FROM lines
), affected AS (
    SELECT page, pages, source, regexp_extract_all(lower(text), '[^\s\v]+') AS words
    FROM numbered WHERE page IN (SELECT page FROM counted WHERE frequent)
), shingles AS (
    SELECT page, pages, source,
        unnest(list_distinct([array_to_string(words[n:n + 4], ' ') FOR n IN range(1, greatest(len(words) - 3, 2))]))
            AS shingle
    FROM affected WHERE len(words) > 0
), shared AS (
    SELECT page, count(*) OVER (PARTITION BY source, shingle) AS holders,
        if(holders > pages * 0.02::DOUBLE / 2, holders, 1) AS copies
    FROM shingles
), near AS (
    SELECT page, list(copies ORDER BY copies DESC)[(4 * count(*) + 4) // 5] AS copies FROM shared GROUP BY page
), voters AS (
    SELECT page, 1 / coalesce(copies, 1) AS vote, round(sum(vote) OVER (PARTITION BY source), 6) AS total
    FROM numbered LEFT JOIN near USING (page)
), judged AS (
    SELECT *, round(sum(if(is_first, vote, 0)) OVER (PARTITION BY source, bare), 6) AS votes,
        frequent AND votes >= 5 AND votes / total > 0.02 AS dropped
    FROM counted JOIN voters USING (page)
), rebuilt AS (
    SELECT page, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '') AS kept,
        count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped
    FROM judged GROUP BY page
), cleaned AS (
    SELECT *, length(text) >= 500 AND NOT regexp_matches(kept, '[^\s\v]') AS whole
    FROM numbered JOIN rebuilt USING (page)
)
SELECT doc_id, d.source, if(whole, d.text, kept) AS text, coalesce(c.n_lines, 0) AS n_lines,
    if(whole, 0, coalesce(c.n_dropped, 0)) AS n_dropped
FROM documents d LEFT JOIN cleaned c ON d.source IS NOT DISTINCT FROM c.source AND d.text = c.text
"""
