-- Every stored registry row as it is.
SELECT compound_id, smiles, std_inchi, std_inchikey, row_pos FROM chem_registry
