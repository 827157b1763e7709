-- New ids follow the order of the hashes, above every id of the map and of the panel.
WITH claimants AS (SELECT social_security_number AS ssn FROM claims_feed WHERE ssn <> ''),
earners AS (SELECT ssn FROM wage_feed WHERE ssn <> ''),
ids AS (
    SELECT ssn, ssn_id, ssn_id AS old_ssn_id FROM person_ids
    UNION ALL
    SELECT ssn,
           row_number() OVER (ORDER BY ssn) + greatest(
               (SELECT max(ssn_id) FROM person_ids), (SELECT max(ssn_id) FROM claim_weeks), 0
           ),
           NULL
    FROM ((FROM claimants UNION FROM earners) EXCEPT SELECT ssn FROM person_ids)
)
SELECT *, ssn IN (FROM claimants) AS in_claims, ssn IN (FROM earners) AS in_wages
FROM ids
