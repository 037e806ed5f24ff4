WITH v AS (
    SELECT objectid, globalid, cmp_type, CreationDate,
           CASE WHEN site = 'new' THEN satellite_short ELSE site END AS site
    FROM mooring
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY site ORDER BY CreationDate DESC, objectid DESC) AS rn,
           count(*) OVER (PARTITION BY site) AS visits
    FROM v WHERE site IS NOT NULL
)
SELECT site, objectid, globalid, cmp_type, CreationDate, visits FROM ranked WHERE rn = 1
