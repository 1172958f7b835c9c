WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'
           ) AS words
    FROM documents
), words AS (
    SELECT row_no, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n_words
    FROM texts
), shingles AS MATERIALIZED (
    SELECT DISTINCT row_no,
           string_agg(word, ' ') OVER (
               PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING
           ) AS shingle
    FROM words
    QUALIFY place = 0 OR place + 3 <= n_words
), sizes AS MATERIALIZED (
    SELECT row_no, count(*) AS size FROM shingles GROUP BY row_no
), links AS MATERIALIZED (
    SELECT a, b
    FROM (
        SELECT ours.row_no AS a, theirs.row_no AS b, count(*) AS shared
        FROM shingles ours JOIN shingles theirs USING (shingle)
        GROUP BY ALL
    )
    JOIN sizes ours ON ours.row_no = a
    JOIN sizes theirs ON theirs.row_no = b
    WHERE 100 * shared >= 90 * (ours.size + theirs.size - shared)
), reached(row_no, other) AS (
    SELECT row_no, row_no FROM texts
    UNION
    SELECT row_no, b FROM reached JOIN links ON other = a
), components AS (
    SELECT reached.row_no, min(doc_id) AS component_id, count(*) AS group_size
    FROM reached JOIN texts ON other = texts.row_no
    GROUP BY ALL
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, group_size
FROM texts JOIN components USING (row_no) LEFT JOIN sizes USING (row_no)
