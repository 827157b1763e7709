WITH attributes AS (
    SELECT ssn_id, week_end_date,
           unnest(['gender', 'race', 'ethnicity', 'disability', 'education', 'birth_date'])
               AS attribute,
           unnest([
               gender::VARCHAR, race::VARCHAR, ethnicity::VARCHAR, disability::VARCHAR,
               education::VARCHAR, birth_date::VARCHAR
           ]) AS value
    FROM claim_weeks
),
compared AS (
    SELECT *, first_value(value) OVER history AS earliest_value,
           last_value(value) OVER history AS latest_value
    FROM attributes
    WINDOW history AS (
        PARTITION BY ssn_id, attribute ORDER BY week_end_date
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
    )
)
SELECT ssn_id, attribute, count(DISTINCT coalesce(value, 'none')) AS value_count, earliest_value,
       latest_value,
       min(week_end_date) FILTER (value IS DISTINCT FROM earliest_value) AS first_change_week
FROM compared
GROUP BY ssn_id, attribute, earliest_value, latest_value
HAVING value_count > 1
