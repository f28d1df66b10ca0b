-- Album attributes from each album's most-streamed row.
SELECT md5(concat_ws('-', album_name, coalesce(artist_name, '_dbt_utils_surrogate_key_null_'))) AS album_id,
       album_name, artist_name, label, genre, release_date, stream_count
FROM (
    SELECT DISTINCT ON (album_name, artist_name) album_name, artist_name, label, genre, release_date, stream_count
    FROM staged_tracks WHERE album_name IS NOT NULL
    ORDER BY album_name, artist_name, stream_count DESC NULLS LAST, release_date ASC NULLS LAST,
             label ASC NULLS LAST, genre ASC NULLS LAST
)
