-- Album keys shared by two or more distinct (album, artist) pairs.
WITH pairs AS (SELECT DISTINCT album_name, artist_name FROM staged_tracks WHERE album_name IS NOT NULL),
keyed AS (
    SELECT md5(concat_ws('-', album_name, coalesce(artist_name, '_dbt_utils_surrogate_key_null_'))) AS album_id,
           album_name || '|' || coalesce(artist_name, '_dbt_utils_surrogate_key_null_') AS name
    FROM pairs
)
SELECT album_id, count(*) AS pairs, list_sort(list(name)) AS names FROM keyed GROUP BY 1 HAVING count(*) > 1
