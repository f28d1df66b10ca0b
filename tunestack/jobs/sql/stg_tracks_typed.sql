-- Typed view of the staging table.
SELECT * REPLACE (CAST(duration_min AS DECIMAL(18,2)) AS duration_min)
FROM (
    WITH typed AS (
        SELECT track_id, track_name, artist_name, album_name, release_date, genre, duration_ms,
               CASE WHEN duration_ms IS NOT NULL
                    THEN CAST(sign(duration_ms) * ((2 * abs(duration_ms) * 100 + 60000) // 120000) AS DOUBLE) / 100 END AS duration_min,
               popularity, danceability, energy, key, loudness, mode, instrumentalness, tempo, stream_count,
               country, explicit, label,
               CAST(date_trunc('month', release_date) AS DATE) AS release_month,
               CAST(year(release_date) AS INTEGER) AS release_year
        FROM staged_tracks
    )
    SELECT * FROM typed
)
