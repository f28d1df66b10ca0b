-- Explicit flag token check per record (whitespace stripped, case-sensitive tokens).
WITH t AS (SELECT drop_file, line_no, coalesce(trim(explicit, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)), '') AS raw FROM track_feed)
SELECT drop_file, line_no,
       CASE WHEN raw IN ('1', 'true', 'True') THEN true WHEN raw IN ('0', 'false', 'False') THEN false END AS is_explicit,
       CASE WHEN raw NOT IN ('0', '1', 'true', 'false', 'True', 'False') THEN 'explicit must be 0 or 1: ' || raw END AS explicit_error
FROM t
