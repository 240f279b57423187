-- Frontfile chemicals files published after their directory's day.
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
SELECT path, feed_date, CAST(timezone('UTC', modified_at) AS DATE) AS published_on,
       CAST(date_diff('day', feed_date, CAST(timezone('UTC', modified_at) AS DATE)) AS INTEGER) AS days_late
FROM cat
WHERE tree = 'frontfile' AND ends_with(path, '.chemicals.tsv.gz') AND feed_date IS NOT NULL
  AND CAST(timezone('UTC', modified_at) AS DATE) > feed_date
