-- Every regular-programme row once per dimension in which it has a category.
-- with: labelled_claims
SELECT *
FROM (
    SELECT *,
           unnest([
               'gender', 'race', 'ethnicity', 'disability', 'age_band', 'education', 'occupation',
               'industry'
           ]) AS dimension,
           unnest([
               gender_label, race_label, ethnicity_label, disability_label, age_band, educ_recode,
               coalesce(occupation_major_code, 'Unknown'),
               if(classified, coalesce(naics_maj_code_rv, 'Unknown'), NULL)
           ]) AS category
    FROM labelled_claims
    WHERE program_type = 1 AND sub_program_type = 1
)
WHERE category IS NOT NULL
