-- Regular-programme rows of new claims, with their cohort.
-- with: labelled_claims
SELECT *,
       CASE WHEN byr_start_week IN (DATE '2020-03-28', DATE '2020-04-04') THEN 'cohort1'
            WHEN byr_start_week IN (DATE '2020-06-27', DATE '2020-07-04') THEN 'cohort2'
            ELSE 'other' END AS cohort
FROM labelled_claims
WHERE program_type = 1 AND sub_program_type = 1 AND claim_type = 1
