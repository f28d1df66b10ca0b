-- Quality check: (track, country) pairs on two or more staged rows.
SELECT 'duplicate_stream_keys' AS check_name, count(*) AS actual, coalesce(sum(n - 1), 0) AS surplus_rows,
       0 AS expected, count(*) = 0 AS passed
FROM (SELECT track_id, country, count(*) AS n FROM staged_tracks GROUP BY 1, 2 HAVING count(*) > 1)
