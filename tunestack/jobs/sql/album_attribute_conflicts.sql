-- Albums whose rows disagree on label, genre or release date (NULL counts as a value).
WITH rows AS (SELECT * FROM staged_tracks WHERE album_name IS NOT NULL),
per AS (
    SELECT album_name, artist_name, count(*) AS rows,
           count(DISTINCT label) + max(CASE WHEN label IS NULL THEN 1 ELSE 0 END) AS labels,
           count(DISTINCT genre) + max(CASE WHEN genre IS NULL THEN 1 ELSE 0 END) AS genres,
           count(DISTINCT release_date) + max(CASE WHEN release_date IS NULL THEN 1 ELSE 0 END) AS dates,
           min(release_date) AS first_date
    FROM rows GROUP BY 1, 2
),
tied AS (
    SELECT r.album_name, r.artist_name, count(DISTINCT (r.label, r.genre)) AS variants
    FROM rows r JOIN per p ON r.album_name = p.album_name AND r.artist_name IS NOT DISTINCT FROM p.artist_name
    WHERE r.release_date = p.first_date GROUP BY 1, 2
)
SELECT p.album_name, p.artist_name, p.rows, p.labels, p.genres, p.dates, coalesce(t.variants > 1, false) AS tied_earliest
FROM per p LEFT JOIN tied t ON p.album_name = t.album_name AND p.artist_name IS NOT DISTINCT FROM t.artist_name
WHERE p.labels > 1 OR p.genres > 1 OR p.dates > 1
