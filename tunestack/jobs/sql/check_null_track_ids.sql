-- Quality check: staged rows without a track id.
SELECT 'null_track_ids' AS check_name, count(*) AS actual, 0 AS expected, count(*) = 0 AS passed
FROM staged_tracks WHERE track_id IS NULL
