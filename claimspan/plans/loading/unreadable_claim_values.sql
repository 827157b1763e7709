-- with: typed_records
WITH filled AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM typed_records) ON COLUMNS(*))
SELECT delivered.name AS column_name, delivered.value AS delivered,
       delivered.value - typed.value AS unreadable
FROM filled delivered
JOIN filled typed ON typed.name IN ('int_' || delivered.name, 'date_' || delivered.name)
