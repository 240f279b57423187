-- Latest stored row per id; rows with a NULL id all stay.
SELECT compound_id, smiles, std_inchi, std_inchikey, row_pos
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY compound_id ORDER BY row_pos DESC) AS rn
      FROM chem_registry)
WHERE rn = 1 OR compound_id IS NULL
