-- Required-field messages per record (blank = NULL or only Unicode whitespace).
WITH t AS (
    SELECT drop_file, line_no,
           coalesce(trim(track_id, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)), '') = '' AS b1,
           coalesce(trim(track_name, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)), '') = '' AS b2,
           coalesce(trim(artist_name, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)), '') = '' AS b3
    FROM track_feed
)
SELECT drop_file, line_no,
       nullif(concat_ws('; ', CASE WHEN b1 THEN 'track_id is null or empty' END,
                              CASE WHEN b2 THEN 'track_name is null or empty' END,
                              CASE WHEN b3 THEN 'artist_name is null or empty' END), '') AS required_errors
FROM t
