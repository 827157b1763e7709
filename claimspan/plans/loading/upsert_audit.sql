-- with: incoming_claims
SELECT i.batch AS certification_week,
       CASE WHEN p.ssn IS NULL THEN 'new_person'
            WHEN c.ssn_id IS NULL THEN 'new_week'
            WHEN c.certification_week > i.batch THEN 'stale'
            ELSE 'replace' END AS outcome,
       count(*) AS person_weeks, count(DISTINCT i.ssn) AS people,
       coalesce(sum(i.pay), 0)::BIGINT AS incoming_pay,
       coalesce(sum(c.total_pay), 0)::BIGINT AS stored_pay
FROM incoming_claims i
LEFT JOIN person_ids p ON p.ssn = i.ssn
LEFT JOIN claim_weeks c ON c.ssn_id = p.ssn_id AND c.week_end_date = i.benefit_week
GROUP BY 1, 2
