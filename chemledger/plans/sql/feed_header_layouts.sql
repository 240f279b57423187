-- Distinct header layouts of the data files and the required headings they lack.
SELECT header, COUNT(*) AS files,
       list_filter(['Compound ID', 'SMILES', 'Standard InChi', 'Standard InChiKey'],
                   lambda h: NOT coalesce(list_contains(header, h), FALSE)) AS missing
FROM feed_files WHERE ends_with(path, '.tsv.gz') GROUP BY header
