-- Every delivered record with its key fields read, and whether it can be keyed.
SELECT *,
       coalesce(ssn <> '' AND benefit_week IS NOT NULL, false) AS has_person_week,
       coalesce(ssn <> '' AND benefit_week IS NOT NULL AND batch IS NOT NULL, false) AS is_usable
FROM (
    SELECT *,
           social_security_number AS ssn,
           CASE WHEN week SIMILAR TO '[0-9]{6}'
                THEN try_strptime('20' || week[5:6] || week[1:4], '%Y%m%d')::DATE END AS batch,
           CASE WHEN week_end_date SIMILAR TO '[0-9]{8}' AND week_end_date >= '0001'
                     AND week_end_date <> '19691231'
                THEN try_strptime(week_end_date, '%Y%m%d')::DATE END AS benefit_week,
           CASE WHEN benefit_year_end SIMILAR TO '[0-9]{8}' AND benefit_year_end >= '0001'
                THEN try_strptime(benefit_year_end, '%Y%m%d')::DATE END AS year_end,
           CASE WHEN total_pay SIMILAR TO ' *[+-]?[0-9]+ *'
                THEN try_cast(total_pay AS INT) END AS pay
    FROM claims_feed
)
