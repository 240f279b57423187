-- Number of stored rows, duplicates included.
SELECT COUNT(*) AS row_count FROM chem_registry
