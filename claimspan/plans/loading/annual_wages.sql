-- with: accepted_wages
SELECT ssn, ssn_id, sum(wage)::DECIMAL(28, 2) AS wages_2019,
       count(DISTINCT quarter) AS quarter_count, count(DISTINCT empr_no) AS employer_count
FROM accepted_wages
LEFT JOIN person_ids USING (ssn)
GROUP BY ssn, ssn_id
