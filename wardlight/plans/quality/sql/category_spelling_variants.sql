SELECT column_name, value, count(*) AS row_count,
       first(value) OVER spellings AS usual_value, first(count(*)) OVER spellings AS usual_row_count
FROM admissions UNPIVOT (value FOR column_name IN (
    admission_type, admission_location, discharge_location, insurance, language, marital_status, race))
GROUP BY column_name, value
WINDOW spellings AS (PARTITION BY column_name, lower(trim(value, ' ')) ORDER BY count(*) DESC, value)
QUALIFY value <> usual_value
