-- with: all_exit_curves
SELECT breakdown AS level, curve[1] AS naics_maj_code_rv, * EXCLUDE (breakdown, curve)
FROM all_exit_curves
WHERE breakdown IN ('state', 'industry')
