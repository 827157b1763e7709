WITH filled AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM claim_weeks) ON COLUMNS(*)),
affected AS (
    UNPIVOT (SELECT count(DISTINCT if(COLUMNS(*) IS NULL, ssn_id, NULL)) FROM claim_weeks)
    ON COLUMNS(*)
)
SELECT name AS column_name, (SELECT count(*) FROM claim_weeks) AS row_count,
       (SELECT count(*) FROM claim_weeks) - filled.value AS null_count,
       affected.value AS people_affected,
       1 - filled.value / (SELECT nullif(count(*), 0) FROM claim_weeks) AS null_share
FROM filled
JOIN affected USING (name)
