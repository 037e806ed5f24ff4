WITH kids AS (
    SELECT DISTINCT 'utr' AS family, objectid, parentglobalid FROM utr
    UNION
    SELECT DISTINCT 'gtp' AS family, objectid, parentglobalid FROM gtp
    UNION
    SELECT DISTINCT 'adcp' AS family, objectid, parentglobalid FROM adcp
    UNION
    SELECT DISTINCT 'ct' AS family, objectid, parentglobalid FROM ct
),
per_parent AS (
    SELECT parentglobalid,
           count(DISTINCT objectid) FILTER (WHERE family = 'utr') AS utr_records,
           count(DISTINCT objectid) FILTER (WHERE family = 'gtp') AS gtp_records,
           count(DISTINCT objectid) FILTER (WHERE family = 'adcp') AS adcp_records,
           count(DISTINCT objectid) FILTER (WHERE family = 'ct') AS ct_records
    FROM kids GROUP BY parentglobalid
)
SELECT m.objectid, m.globalid, m.cmp_type,
       CASE WHEN m.site = 'new' THEN m.satellite_short ELSE m.site END AS site,
       COALESCE(p.utr_records, 0) AS utr_records, COALESCE(p.gtp_records, 0) AS gtp_records,
       COALESCE(p.adcp_records, 0) AS adcp_records, COALESCE(p.ct_records, 0) AS ct_records
FROM mooring m LEFT JOIN per_parent p ON p.parentglobalid = m.globalid
