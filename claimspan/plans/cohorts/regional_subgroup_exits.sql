-- with: all_exit_curves
SELECT curve[1] AS region, curve[2] AS dimension, curve[3] AS category, * EXCLUDE (breakdown, curve)
FROM all_exit_curves
WHERE breakdown = 'regional_subgroup'
