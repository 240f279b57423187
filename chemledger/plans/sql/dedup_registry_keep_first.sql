-- Earliest stored row per id; NULL ids form one group.
SELECT compound_id, smiles, std_inchi, std_inchikey, row_pos
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY compound_id ORDER BY row_pos ASC) AS rn
      FROM chem_registry)
WHERE rn = 1
