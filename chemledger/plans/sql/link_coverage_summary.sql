-- Per in-house id: rows, links per tier, distinct registry ids and status.
WITH reg AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY compound_id ORDER BY row_pos DESC) AS rn FROM chem_registry) WHERE rn = 1 OR compound_id IS NULL),
exact AS (SELECT i.cmpd_id, r.compound_id FROM inhouse_compounds i JOIN reg r ON r.std_inchi = i.inchi),
unmatched AS (SELECT cmpd_id, inchi FROM inhouse_compounds
              WHERE cmpd_id IS NULL
                 OR cmpd_id NOT IN (SELECT cmpd_id FROM exact WHERE cmpd_id IS NOT NULL)),
stereo AS (SELECT u.cmpd_id, r.compound_id FROM unmatched u
           JOIN reg r ON r.std_inchi = split_part(split_part(u.inchi, '/b', 1), '/t', 1)),
links AS (SELECT cmpd_id, compound_id, 'exact' AS tier FROM exact
          UNION ALL SELECT cmpd_id, compound_id, 'stereo' AS tier FROM stereo),
per_id AS (SELECT cmpd_id, COUNT(*) AS in_rows FROM inhouse_compounds GROUP BY cmpd_id),
per_link AS (SELECT cmpd_id, COUNT(*) FILTER (WHERE tier = 'exact') AS exact_links,
                    COUNT(*) FILTER (WHERE tier = 'stereo') AS stereo_links,
                    COUNT(DISTINCT compound_id) AS distinct_registry_ids
             FROM links GROUP BY cmpd_id),
coverage AS (
  SELECT p.cmpd_id, p.in_rows, COALESCE(l.exact_links, 0) AS exact_links,
         COALESCE(l.stereo_links, 0) AS stereo_links,
         COALESCE(l.distinct_registry_ids, 0) AS distinct_registry_ids,
         CASE WHEN COALESCE(l.exact_links, 0) > 0 THEN 'exact'
              WHEN COALESCE(l.stereo_links, 0) > 0 THEN 'stereo' ELSE 'none' END AS status
  FROM per_id p LEFT JOIN per_link l ON p.cmpd_id IS NOT DISTINCT FROM l.cmpd_id)
SELECT cmpd_id, in_rows, exact_links, stereo_links, distinct_registry_ids, status FROM coverage
