-- First linking tier: identical standard InChI.
WITH reg AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY compound_id ORDER BY row_pos DESC) AS rn FROM chem_registry) WHERE rn = 1 OR compound_id IS NULL)
SELECT i.cmpd_id, r.compound_id FROM inhouse_compounds i JOIN reg r ON r.std_inchi = i.inchi
