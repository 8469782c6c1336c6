-- uses: diagnosis_profile
SELECT * FROM diagnosis_profile WHERE icd_version = 10 AND contains(lower(long_title), 'chronic')
