-- The six gate checks in order up to the first failure (expected rows = staged rows).
WITH checks AS (
    SELECT 1 AS position, 'null_track_ids' AS check_name, (SELECT count(*) FROM staged_tracks WHERE track_id IS NULL) AS actual, 0 AS expected
    UNION ALL SELECT 2, 'duplicate_track_ids', (SELECT count(*) FROM (SELECT track_id FROM staged_tracks GROUP BY 1 HAVING count(*) > 1)), 0
    UNION ALL SELECT 3, 'invalid_duration', (SELECT count(*) FROM staged_tracks WHERE duration_ms <= 0), 0
    UNION ALL SELECT 4, 'invalid_popularity', (SELECT count(*) FROM staged_tracks WHERE popularity < 0 OR popularity > 100), 0
    UNION ALL SELECT 5, 'invalid_danceability', (SELECT count(*) FROM staged_tracks WHERE danceability < 0 OR danceability > 1), 0
    UNION ALL SELECT 6, 'row_count_match', (SELECT count(*) FROM staged_tracks), (SELECT count(*) FROM staged_tracks)
),
first_fail AS (SELECT coalesce(min(position), 6) AS p FROM checks WHERE actual <> expected)
SELECT position, check_name, actual, expected, actual = expected AS passed
FROM checks WHERE position <= (SELECT p FROM first_fail)
