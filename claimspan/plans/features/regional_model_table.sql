-- with: scaled_features
SELECT area AS region, * EXCLUDE (scope, area) FROM scaled_features WHERE scope = 'region'
