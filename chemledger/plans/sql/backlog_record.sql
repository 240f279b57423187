-- Daily runs whose own day directory was not yet published.
WITH files AS (
  SELECT file_id, path, modified_at,
         CASE WHEN starts_with(path, 'data/external/frontfile/') THEN 'frontfile'
              WHEN starts_with(path, 'data/external/backfile/') THEN 'backfile' END AS tree,
         CASE WHEN starts_with(path, 'data/external/frontfile/')
              THEN CAST(try_strptime(NULLIF(regexp_extract(path, '^data/external/frontfile/([0-9]{4}/[0-9]{2}/[0-9]{2})/[^/]+$', 1), ''), '%Y/%m/%d') AS DATE) END AS feed_date,
         NULLIF(regexp_extract(path, '^data/external/backfile/([^/]+)/', 1), '') AS year_dir,
         regexp_extract(path, '[^/]*$') AS file_name
  FROM feed_files),
cat AS (
  SELECT *, CASE WHEN file_name = 'newfiles.txt' THEN 'manifest'
                 WHEN tree = 'frontfile' AND ends_with(file_name, '.chemicals.tsv.gz') THEN 'front_data'
                 WHEN tree = 'backfile' AND ends_with(file_name, '.tsv.gz') THEN 'back_data'
                 ELSE 'other' END AS kind
  FROM files)
SELECT r.run_id, CAST(timezone('UTC', r.run_at) AS DATE) AS feed_date
FROM load_runs r
WHERE r.frontfile AND r.custom_day IS NULL AND r.custom_month IS NULL AND r.custom_year IS NULL
  AND NOT EXISTS (SELECT 1 FROM cat c WHERE c.feed_date = CAST(timezone('UTC', r.run_at) AS DATE)
                  AND c.modified_at <= r.run_at)
