WITH kids AS (
    SELECT DISTINCT 'utr' AS family, objectid, parentglobalid FROM utr
    UNION
    SELECT DISTINCT 'gtp' AS family, objectid, parentglobalid FROM gtp
    UNION
    SELECT DISTINCT 'adcp' AS family, objectid, parentglobalid FROM adcp
    UNION
    SELECT DISTINCT 'ct' AS family, objectid, parentglobalid FROM ct
)
SELECT objectid, globalid, cmp_type,
       CASE WHEN site = 'new' THEN satellite_short ELSE site END AS site, CreationDate
FROM mooring m
WHERE NOT EXISTS (SELECT 1 FROM kids k WHERE k.parentglobalid = m.globalid)
