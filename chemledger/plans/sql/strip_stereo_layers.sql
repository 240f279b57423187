-- InChI cut before its first /b layer, then before its first /t layer.
SELECT cmpd_id, inchi, split_part(split_part(inchi, '/b', 1), '/t', 1) AS stripped
FROM inhouse_compounds
