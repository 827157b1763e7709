-- with: all_exit_curves
SELECT curve[1] AS dimension, curve[2] AS category, * EXCLUDE (breakdown, curve)
FROM all_exit_curves
WHERE breakdown = 'subgroup' AND curve[1] IN ('gender', 'race', 'age_band', 'occupation')
