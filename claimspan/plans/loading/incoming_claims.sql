-- The winning record of each person and week among the batches that the panel does not hold.
-- with: ranked_records
SELECT *
FROM ranked_records
WHERE NOT EXISTS (SELECT 1 FROM claim_weeks WHERE certification_week = batch)
QUALIFY precedence = min(precedence) OVER (PARTITION BY ssn, benefit_week)
