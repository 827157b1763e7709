-- with: merged_panel
SELECT * FROM merged_panel WHERE ssn IS NOT NULL
