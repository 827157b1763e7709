-- with: all_exit_curves
SELECT try_cast(curve[1] AS DATE) AS byr_start_week, * EXCLUDE (breakdown, curve)
FROM all_exit_curves
WHERE breakdown = 'entry_week'
