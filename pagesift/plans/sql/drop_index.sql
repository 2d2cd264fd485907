WITH stages (stage, index_name, copies) AS (
    VALUES ('loaded', 'scans', 1), ('dropped', 'scans', NULL), ('recreated', 'scans', 0),
           ('loaded', 'scans_old', 1), ('dropped', 'scans_old', 1), ('recreated', 'scans_old', 1)
)
SELECT stage, index_name, copies IS NOT NULL AS present,
       copies * (SELECT count(*) FROM indexed_pages) AS n_pages
FROM stages
