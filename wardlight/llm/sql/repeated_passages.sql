-- uses: corpus_words
WITH placed AS (
    SELECT row_id, doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM corpus_words
), windows AS (
    SELECT row_id, doc_id, place AS start, string_agg(word, ' ') OVER fifty AS passage
    FROM placed
    WINDOW fifty AS (PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY place + 49 <= n_words
), later AS (
    SELECT row_id, start FROM windows QUALIFY min(doc_id) OVER (PARTITION BY passage) < coalesce(doc_id, 1e19)
), removed AS (
    SELECT DISTINCT row_id, unnest(range(start, start + 50)) AS place FROM later
), kept AS (
    SELECT row_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept
    FROM placed ANTI JOIN removed USING (row_id, place)
    GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept, '')) AS kept_sha256
FROM corpus_words LEFT JOIN kept USING (row_id)
