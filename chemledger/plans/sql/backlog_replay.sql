-- Backlog days loadable by 2021-03-01 00:00 UTC, in date order.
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
days AS (SELECT DISTINCT feed_date FROM backlog_days),
st AS (SELECT d.feed_date,
              EXISTS (SELECT 1 FROM cat c WHERE c.feed_date = d.feed_date
                      AND c.modified_at <= TIMESTAMPTZ '2021-03-01 00:00:00+00') AS loadable
       FROM days d)
SELECT feed_date, loadable,
       CASE WHEN loadable THEN CAST(ROW_NUMBER() OVER (PARTITION BY loadable ORDER BY feed_date) AS INTEGER) END AS load_seq
FROM st
