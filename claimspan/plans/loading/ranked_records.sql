-- Usable records with a precedence: among those of one person and week, the lowest wins.
-- with: dated_records
SELECT *,
       row_number() OVER (
           ORDER BY batch DESC, pay DESC NULLS LAST, claimant_id_number DESC NULLS LAST,
               claimant_birth_date DESC NULLS LAST, gender DESC NULLS LAST, race DESC NULLS LAST,
               ethnic DESC NULLS LAST, claimant_disability DESC NULLS LAST,
               claimant_education_ DESC NULLS LAST, veteran_status DESC NULLS LAST,
               claimant_county_resident DESC NULLS LAST, claimant_state DESC NULLS LAST,
               city DESC NULLS LAST, zip_code DESC NULLS LAST, industry DESC NULLS LAST,
               standard_occupation_code DESC NULLS LAST, last_employer_name DESC NULLS LAST,
               last_employer_account_number DESC NULLS LAST, date_filed DESC NULLS LAST,
               benefit_year_end DESC NULLS LAST
       ) AS precedence
FROM dated_records
WHERE is_usable
