-- People are told apart by their hash, or by their id if the identity map lacks them.
-- with: merged_panel, annual_wages
WITH entries AS (
    SELECT 'created' AS stage, 'claim_weeks' AS table_name, week_end_date::VARCHAR AS period, ssn,
           ssn_id, total_pay::DECIMAL(38, 2) AS amount
    FROM claim_weeks
    LEFT JOIN person_ids USING (ssn_id)
    UNION ALL
    SELECT 'loaded', 'claim_weeks', week_end_date::VARCHAR, ssn, ssn_id, total_pay FROM merged_panel
    UNION ALL
    SELECT 'loaded', 'quarter_wages', 'Q' || quarter, ssn, NULL, wage FROM accepted_wages
    UNION ALL
    SELECT 'loaded', 'wages_2019', NULL, ssn, NULL, wages_2019 FROM annual_wages
    UNION ALL
    SELECT 'loaded', 'analysis', week_end_date::VARCHAR, ssn, p.ssn_id, wages_2019
    FROM merged_panel p
    LEFT JOIN annual_wages USING (ssn)
    WHERE week_end_date >= DATE '2020-01-01'
),
names (stage, table_name) AS (
    VALUES ('created', 'claim_weeks'), ('created', 'quarter_wages'), ('loaded', 'claim_weeks'),
           ('loaded', 'quarter_wages'), ('loaded', 'wages_2019'), ('loaded', 'analysis')
),
periods AS (
    SELECT stage, table_name, 'all' AS period, ssn, ssn_id, amount
    FROM names
    LEFT JOIN entries USING (stage, table_name)
    UNION ALL
    FROM entries WHERE period IS NOT NULL
)
SELECT stage, table_name, period, count(person) AS row_count, count(DISTINCT person) AS people,
       count(DISTINCT ssn) AS mapped_people, sum(amount)::DECIMAL(38, 2) AS amount_sum
FROM (SELECT *, coalesce('hash ' || ssn, 'id ' || ssn_id) AS person FROM periods)
GROUP BY stage, table_name, period
