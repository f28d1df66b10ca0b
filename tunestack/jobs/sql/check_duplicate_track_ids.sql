-- Quality check: track ids on two or more staged rows (NULL is one value).
SELECT 'duplicate_track_ids' AS check_name, count(*) AS actual, 0 AS expected, count(*) = 0 AS passed
FROM (SELECT track_id FROM staged_tracks GROUP BY track_id HAVING count(*) > 1)
