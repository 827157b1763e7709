-- with: dated_records
WITH dated AS (
    SELECT 'panel_weeks' AS series, week_end_date AS day FROM claim_weeks
    UNION ALL
    SELECT 'panel_batches', certification_week FROM claim_weeks WHERE certification_week IS NOT NULL
    UNION ALL
    SELECT 'feed_weeks', benefit_week FROM dated_records WHERE is_usable
    UNION ALL
    SELECT 'feed_batches', batch FROM dated_records WHERE is_usable
),
placed AS (SELECT *, day + (6 - dayofweek(day))::INT AS calendar_week FROM dated),
calendar AS (
    SELECT series,
           unnest(generate_series(min(calendar_week), max(calendar_week), INTERVAL 7 DAY))::DATE
               AS calendar_week
    FROM placed
    GROUP BY series
),
counted AS (
    SELECT series, calendar_week, count(day) AS row_count,
           count(*) FILTER (day <> calendar_week) AS off_day_rows, row_count = 0 AS is_missing,
           sum(row_count) OVER (PARTITION BY series ORDER BY calendar_week) AS rows_so_far
    FROM calendar
    LEFT JOIN placed USING (series, calendar_week)
    GROUP BY series, calendar_week
)
SELECT * EXCLUDE (rows_so_far),
       if(is_missing, count(*) OVER (PARTITION BY series, rows_so_far) - 1, 0)::INT AS gap_weeks,
       calendar_week >= DATE '2020-03-14' AND (calendar_week - DATE '2020-03-14') % 14 = 0
           AS is_tick
FROM counted
