-- uses: child_filings
WITH RECURSIVE
filings AS (SELECT hadm_id, subject_id FROM child_filings UNION SELECT hadm_id, subject_id FROM admissions),
links AS (
    SELECT a.subject_id, b.subject_id AS other, hadm_id
    FROM filings a JOIN filings b USING (hadm_id) WHERE a.subject_id <> b.subject_id),
reached(subject_id, member) AS (
    SELECT subject_id, subject_id FROM links
    UNION
    SELECT reached.subject_id, other FROM reached JOIN links ON member = links.subject_id)
SELECT subject_id, min(member) AS cluster_id, count(*) AS cluster_size,
       (SELECT count(DISTINCT hadm_id) FROM links WHERE subject_id = reached.subject_id) AS shared_admissions
FROM reached GROUP BY subject_id
