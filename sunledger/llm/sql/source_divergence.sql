-- Every group is given every kept term, which the Spark code never does.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS text
    FROM documents
), words AS MATERIALIZED (
    SELECT doc, lang, source,
           unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), kept AS (
    SELECT lang, term, count(*) AS n FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 3
), groups AS (
    SELECT DISTINCT lang, source FROM texts
), counts AS (
    SELECT lang, source, term, count(doc) AS n
    FROM groups JOIN kept USING (lang) LEFT JOIN words USING (lang, source, term)
    GROUP BY ALL
), shares AS MATERIALIZED (
    SELECT *, 1 + 1000000000::HUGEINT * (n + 1) // sum(n + 1) OVER (PARTITION BY lang, source) AS p
    FROM counts
), language_shares AS (
    SELECT lang, term, 1 + 1000000000::HUGEINT * (n + 1) // sum(n + 1) OVER (PARTITION BY lang) AS q
    FROM kept
), distances AS (
    SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
    FROM shares a JOIN shares b USING (lang, term)
    GROUP BY ALL
), findings AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0) AS value
    FROM groups a
    JOIN groups b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN distances d ON (d.lang, d.source, d.item) = (a.lang, a.source, b.source)
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q
    FROM shares JOIN language_shares USING (lang, term)
    WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM findings
QUALIFY part = 'pair' OR rank <= 200
