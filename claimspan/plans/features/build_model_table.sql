-- with: scaled_features
SELECT * EXCLUDE (scope, area) FROM scaled_features WHERE scope = 'covered'
