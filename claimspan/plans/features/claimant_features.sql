-- with: scoped_features
SELECT * EXCLUDE (scope, area, county_fips_code, label) FROM scoped_features WHERE scope = 'all'
