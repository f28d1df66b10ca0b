-- Share of explicit rows per genre.
SELECT genre, count(*) AS rows, count(*) FILTER (WHERE explicit) AS explicit_rows,
       CAST(count(*) FILTER (WHERE explicit) AS DOUBLE) / count(*) AS explicit_share
FROM staged_tracks WHERE genre IS NOT NULL GROUP BY 1
