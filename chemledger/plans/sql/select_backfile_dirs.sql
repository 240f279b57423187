-- Backfile directories of 1950 to 2018 with batch order and data file count.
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
dirs AS (SELECT year_dir,
                CASE WHEN regexp_matches(split_part(year_dir, '_', 1), '^[0-9]{1,9}$')
                     THEN CAST(split_part(year_dir, '_', 1) AS INTEGER) END AS year,
                COUNT(*) FILTER (WHERE ends_with(file_name, '.tsv.gz')) AS data_files
         FROM cat WHERE year_dir IS NOT NULL GROUP BY year_dir)
SELECT year_dir, year, CAST(ROW_NUMBER() OVER (ORDER BY year_dir) AS INTEGER) AS batch_seq, data_files
FROM dirs WHERE year BETWEEN 1950 AND 2018
