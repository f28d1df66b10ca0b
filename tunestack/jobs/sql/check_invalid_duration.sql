-- Quality check: staged rows with duration_ms <= 0.
SELECT 'invalid_duration' AS check_name, count(*) AS actual, 0 AS expected, count(*) = 0 AS passed
FROM staged_tracks WHERE duration_ms <= 0
