SELECT 'mooring' AS table_name, Editor, CAST(date_trunc('month', EditDate) AS DATE) AS month, count(DISTINCT objectid) AS records FROM mooring GROUP BY ALL
UNION ALL
SELECT 'utr' AS table_name, Editor, CAST(date_trunc('month', EditDate) AS DATE) AS month, count(DISTINCT objectid) AS records FROM utr GROUP BY ALL
UNION ALL
SELECT 'gtp' AS table_name, Editor, CAST(date_trunc('month', EditDate) AS DATE) AS month, count(DISTINCT objectid) AS records FROM gtp GROUP BY ALL
UNION ALL
SELECT 'adcp' AS table_name, Editor, CAST(date_trunc('month', EditDate) AS DATE) AS month, count(DISTINCT objectid) AS records FROM adcp GROUP BY ALL
UNION ALL
SELECT 'ct' AS table_name, Editor, CAST(date_trunc('month', EditDate) AS DATE) AS month, count(DISTINCT objectid) AS records FROM ct GROUP BY ALL
