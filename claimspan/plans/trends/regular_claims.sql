-- with: labelled_claims
SELECT *
FROM labelled_claims
WHERE program_type = 1 AND sub_program_type = 1 AND week_end_date >= DATE '2020-03-07'
