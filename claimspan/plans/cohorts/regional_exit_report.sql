-- with: all_exit_curves
SELECT breakdown AS level, curve[1] AS region, curve[2] AS educ_recode, * EXCLUDE (breakdown, curve)
FROM all_exit_curves
WHERE breakdown IN ('region', 'education')
