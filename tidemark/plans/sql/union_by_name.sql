SELECT 'utr' AS family, objectid, EditDate FROM utr
UNION ALL
SELECT 'gtp' AS family, objectid, EditDate FROM gtp
UNION ALL
SELECT 'adcp' AS family, objectid, EditDate FROM adcp
UNION ALL
SELECT 'ct' AS family, objectid, EditDate FROM ct
