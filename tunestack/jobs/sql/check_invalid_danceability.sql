-- Quality check: staged rows with danceability outside 0-1.
SELECT 'invalid_danceability' AS check_name, count(*) AS actual, 0 AS expected, count(*) = 0 AS passed
FROM staged_tracks WHERE danceability < 0 OR danceability > 1
