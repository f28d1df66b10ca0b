-- Track ids on two or more staged rows with rows, countries and exact copies.
WITH per AS (
    SELECT track_id, count(*) AS rows, count(DISTINCT country) AS countries FROM staged_tracks
    GROUP BY 1 HAVING count(*) > 1
),
distinct_rows AS (
    SELECT track_id, count(*) AS n FROM (SELECT DISTINCT * FROM staged_tracks) GROUP BY 1
)
SELECT p.track_id, p.rows, p.countries, p.rows - d.n AS exact_copies
FROM per p JOIN distinct_rows d ON p.track_id IS NOT DISTINCT FROM d.track_id
