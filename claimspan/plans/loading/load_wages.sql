-- New ids follow the order of the hashes, above every id of the map and of the panel.
-- with: accepted_wages
WITH ids AS (
    SELECT ssn, ssn_id FROM person_ids
    UNION ALL
    SELECT ssn,
           row_number() OVER (ORDER BY ssn) + greatest(
               (SELECT max(ssn_id) FROM person_ids), (SELECT max(ssn_id) FROM claim_weeks), 0
           )
    FROM (SELECT ssn FROM accepted_wages EXCEPT SELECT ssn FROM person_ids)
)
SELECT year, quarter, ssn, empr_no, ssn_id, wage, DATE '2021-01-19' AS date_updated
FROM accepted_wages
JOIN ids USING (ssn)
