-- uses: corpus_words
WITH windows AS (
    SELECT row_id, start,
           list(word) OVER (PARTITION BY row_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS words
    FROM (SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM corpus_words)
), repeated AS (
    SELECT row_id, start FROM windows WHERE len(words) = 8 QUALIFY count(*) OVER (PARTITION BY row_id, words) > 1
), repeats AS (
    SELECT row_id, count(DISTINCT start + step) AS covered FROM repeated, range(8) AS steps(step) GROUP BY row_id
), lined AS (
    SELECT *, [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM corpus_words
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(text, '[^#*$%&|<>]+', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words,
       len(words) < 20 OR 100 * coalesce(covered, 0) > 30 * len(words) AS base_failed
FROM lined LEFT JOIN repeats USING (row_id)
