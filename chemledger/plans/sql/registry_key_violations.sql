-- Key values that are NULL or repeated.
SELECT compound_id, COUNT(*) AS row_count FROM chem_registry
GROUP BY compound_id HAVING compound_id IS NULL OR COUNT(*) > 1
