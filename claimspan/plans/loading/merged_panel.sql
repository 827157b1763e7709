-- The panel after the weekly load. New ids follow the order of the hashes.
-- with: incoming_claims
WITH ids AS (
    SELECT ssn, ssn_id FROM person_ids
    UNION ALL
    SELECT ssn,
           row_number() OVER (ORDER BY ssn) + greatest(
               (SELECT max(ssn_id) FROM person_ids), (SELECT max(ssn_id) FROM claim_weeks), 0
           )
    FROM (SELECT ssn FROM incoming_claims EXCEPT SELECT ssn FROM person_ids)
),
loaded AS (
    SELECT i.*, ids.ssn_id, o.occupation_major_code,
           (i.year_end - INTERVAL 1 YEAR)::DATE + 1 AS year_start,
           if(c.ssn_id IS NULL, 'inserted', 'replaced') AS action
    FROM incoming_claims i
    JOIN ids USING (ssn)
    LEFT JOIN claim_weeks c ON c.ssn_id = ids.ssn_id AND c.week_end_date = i.benefit_week
    LEFT JOIN occupation_codes o ON o.system_occ_code = CASE
        WHEN i.standard_occupation_code SIMILAR TO ' *[+-]?[0-9]+ *'
        THEN try_cast(i.standard_occupation_code AS BIGINT) END
    WHERE NOT coalesce(c.certification_week > i.batch, false)
)
SELECT ssn, benefit_week AS week_end_date, ssn_id, action, batch AS certification_week,
       year_start + (7 - (dayofweek(year_start) + 1) % 7)::INT AS byr_start_week,
       lpad(claimant_county_resident, 3, '0') AS county_fips_code,
       occupation_major_code, pay AS total_pay
FROM loaded
UNION ALL
SELECT ssn, week_end_date, ssn_id, 'kept', certification_week, byr_start_week, county_fips_code,
       occupation_major_code, total_pay
FROM claim_weeks c
LEFT JOIN person_ids USING (ssn_id)
WHERE NOT EXISTS (
    SELECT 1 FROM loaded l WHERE l.ssn_id = c.ssn_id AND l.benefit_week = c.week_end_date
)
