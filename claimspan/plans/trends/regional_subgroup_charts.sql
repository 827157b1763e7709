-- with: regional_cross_section_report, regional_subgroup_counts, regional_subgroup_exits
WITH charted AS (
    FROM (FROM regional_subgroup_counts UNION ALL BY NAME FROM regional_subgroup_exits)
    WHERE dimension IN ('gender', 'race', 'age_band', 'occupation')
       OR dimension = 'industry' AND category <> 'Unknown'
),
peaks AS (
    SELECT region, first(week_end_date ORDER BY claimant_count DESC, week_end_date) AS week_end_date
    FROM regional_cross_section_report
    WHERE level = 'region'
    GROUP BY region
),
leaders AS (
    SELECT *,
           (row_number() OVER (
               PARTITION BY region, dimension, week_end_date, week_number
               ORDER BY claimant_count DESC, category
           ))::INT AS category_rank
    FROM charted
    QUALIFY category_rank <= 5
),
at_peak AS (FROM leaders JOIN peaks USING (region, week_end_date))
SELECT 'peak_bars' AS chart, region, dimension, category, week_end_date, week_number, category_rank,
       claimant_count::DOUBLE AS value
FROM at_peak
UNION ALL
SELECT unnest(['count_trends', 'pay_trends']), region, dimension, category, c.week_end_date, NULL,
       category_rank, unnest([c.claimant_count, c.avg_total_pay])
FROM charted c JOIN at_peak USING (region, dimension, category)
WHERE c.week_end_date < (SELECT max(week_end_date) FROM regional_cross_section_report)
UNION ALL
SELECT 'attrition', region, dimension, category, NULL, c.week_number, category_rank, c.stay_pct
FROM charted c JOIN leaders l USING (region, dimension, category)
WHERE l.week_number = 1 AND c.week_number <= 30
