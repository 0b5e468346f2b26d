WITH RECURSIVE worded AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no,
           doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'
           ) AS words
    FROM documents
),
words AS (
    SELECT row_no, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded
),
shingles AS MATERIALIZED (
    SELECT DISTINCT row_no, string_agg(word, ' ') OVER next_four AS shingle
    FROM words
    WINDOW next_four AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY place <= greatest(n_words - 3, 1)
),
sizes AS (SELECT row_no, count(*) AS size FROM shingles GROUP BY row_no),
links AS MATERIALIZED (
    SELECT a, b
    FROM (
        SELECT x.row_no AS a, y.row_no AS b, count(*) AS overlap
        FROM shingles x JOIN shingles y USING (shingle)
        GROUP BY ALL
    )
    JOIN sizes x ON x.row_no = a
    JOIN sizes y ON y.row_no = b
    WHERE 100 * overlap >= 85 * (x.size + y.size - overlap)
),
reachable AS (
    SELECT row_no, doc_id AS reached FROM worded
    UNION
    SELECT b, reached FROM reachable JOIN links ON a = row_no
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(reached) AS component_id
FROM worded LEFT JOIN sizes USING (row_no) JOIN reachable USING (row_no)
GROUP BY row_no, doc_id, size
