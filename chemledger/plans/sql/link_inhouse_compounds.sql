-- Both tiers as one multiset.
WITH reg AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY compound_id ORDER BY row_pos DESC) AS rn FROM chem_registry) WHERE rn = 1 OR compound_id IS NULL),
exact AS (SELECT i.cmpd_id, r.compound_id FROM inhouse_compounds i JOIN reg r ON r.std_inchi = i.inchi),
unmatched AS (SELECT cmpd_id, inchi FROM inhouse_compounds
              WHERE cmpd_id IS NULL
                 OR cmpd_id NOT IN (SELECT cmpd_id FROM exact WHERE cmpd_id IS NOT NULL)),
stereo AS (SELECT u.cmpd_id, r.compound_id FROM unmatched u
           JOIN reg r ON r.std_inchi = split_part(split_part(u.inchi, '/b', 1), '/t', 1)),
links AS (SELECT cmpd_id, compound_id, 'exact' AS tier FROM exact
          UNION ALL SELECT cmpd_id, compound_id, 'stereo' AS tier FROM stereo)
SELECT cmpd_id, compound_id, tier FROM links
