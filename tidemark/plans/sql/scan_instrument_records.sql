SELECT 'utr' AS family, objectid, globalid, parentglobalid, CreationDate, EditDate FROM utr
UNION ALL
SELECT 'gtp' AS family, objectid, globalid, parentglobalid, CreationDate, EditDate FROM gtp
UNION ALL
SELECT 'adcp' AS family, objectid, globalid, parentglobalid, CreationDate, EditDate FROM adcp
UNION ALL
SELECT 'ct' AS family, objectid, globalid, parentglobalid, CreationDate, EditDate FROM ct
