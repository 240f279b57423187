-- Standard InChIs shared by two or more ids of the current registry.
WITH reg AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY compound_id ORDER BY row_pos DESC) AS rn FROM chem_registry) WHERE rn = 1 OR compound_id IS NULL)
SELECT std_inchi, COUNT(DISTINCT compound_id) AS id_count, list_sort(list(DISTINCT compound_id)) AS ids
FROM reg WHERE std_inchi IS NOT NULL AND compound_id IS NOT NULL
GROUP BY std_inchi HAVING COUNT(DISTINCT compound_id) >= 2
