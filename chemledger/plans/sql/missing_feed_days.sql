-- Days of the feed span without a directory, and whether the backlog has them.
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
  FROM files),
span AS (SELECT CAST(d AS DATE) AS feed_date
         FROM generate_series(DATE '2020-11-01', DATE '2021-02-28', INTERVAL 1 DAY) t(d))
SELECT s.feed_date, s.feed_date IN (SELECT feed_date FROM backlog_days) AS in_backlog
FROM span s WHERE s.feed_date NOT IN (SELECT feed_date FROM cat WHERE feed_date IS NOT NULL)
