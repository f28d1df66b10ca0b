-- Quality check: staged rows with popularity outside 0-100.
SELECT 'invalid_popularity' AS check_name, count(*) AS actual, 0 AS expected, count(*) = 0 AS passed
FROM staged_tracks WHERE popularity < 0 OR popularity > 100
