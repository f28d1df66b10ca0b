-- Files that landed after their run date, and how many later-dated files landed before them.
WITH files AS (SELECT drop_file, run_date, landed_at, CAST(timezone('UTC', landed_at) AS DATE) AS landed_date FROM landing_drops)
SELECT f.drop_file, f.run_date, f.landed_at, CAST(f.landed_date - f.run_date AS INTEGER) AS days_late,
       (SELECT count(*) FROM files g WHERE g.run_date > f.run_date AND g.landed_at < f.landed_at) AS overtaken_by
FROM files f
WHERE f.landed_date > f.run_date
