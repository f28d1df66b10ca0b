-- NULLs, blanks, distinct values and max length per drop file and feed column.
WITH long AS (
    SELECT drop_file, 'track_id' AS "column", track_id AS value FROM track_feed
    UNION ALL SELECT drop_file, 'track_name' AS "column", track_name AS value FROM track_feed
    UNION ALL SELECT drop_file, 'artist_name' AS "column", artist_name AS value FROM track_feed
    UNION ALL SELECT drop_file, 'album_name' AS "column", album_name AS value FROM track_feed
    UNION ALL SELECT drop_file, 'release_date' AS "column", release_date AS value FROM track_feed
    UNION ALL SELECT drop_file, 'genre' AS "column", genre AS value FROM track_feed
    UNION ALL SELECT drop_file, 'duration_ms' AS "column", duration_ms AS value FROM track_feed
    UNION ALL SELECT drop_file, 'popularity' AS "column", popularity AS value FROM track_feed
    UNION ALL SELECT drop_file, 'danceability' AS "column", danceability AS value FROM track_feed
    UNION ALL SELECT drop_file, 'energy' AS "column", energy AS value FROM track_feed
    UNION ALL SELECT drop_file, 'key' AS "column", key AS value FROM track_feed
    UNION ALL SELECT drop_file, 'loudness' AS "column", loudness AS value FROM track_feed
    UNION ALL SELECT drop_file, 'mode' AS "column", mode AS value FROM track_feed
    UNION ALL SELECT drop_file, 'instrumentalness' AS "column", instrumentalness AS value FROM track_feed
    UNION ALL SELECT drop_file, 'tempo' AS "column", tempo AS value FROM track_feed
    UNION ALL SELECT drop_file, 'stream_count' AS "column", stream_count AS value FROM track_feed
    UNION ALL SELECT drop_file, 'country' AS "column", country AS value FROM track_feed
    UNION ALL SELECT drop_file, 'explicit' AS "column", explicit AS value FROM track_feed
    UNION ALL SELECT drop_file, 'label' AS "column", label AS value FROM track_feed
)
SELECT drop_file, "column", count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS nulls,
       count(*) FILTER (WHERE value IS NOT NULL AND trim(value, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) = '') AS blanks,
       count(DISTINCT value) AS distinct_values, CAST(max(length(value)) AS INTEGER) AS max_length
FROM long GROUP BY 1, 2
