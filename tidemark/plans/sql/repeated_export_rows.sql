SELECT 'mooring' AS table_name, c.objectid, c.copies, v.variants = 1 AS identical
FROM (SELECT objectid, count(*) AS copies FROM mooring GROUP BY objectid HAVING count(*) > 1) c
JOIN (SELECT objectid, count(*) AS variants FROM (SELECT DISTINCT * FROM mooring) GROUP BY objectid) v USING (objectid)
UNION ALL
SELECT 'utr' AS table_name, c.objectid, c.copies, v.variants = 1 AS identical
FROM (SELECT objectid, count(*) AS copies FROM utr GROUP BY objectid HAVING count(*) > 1) c
JOIN (SELECT objectid, count(*) AS variants FROM (SELECT DISTINCT * FROM utr) GROUP BY objectid) v USING (objectid)
UNION ALL
SELECT 'gtp' AS table_name, c.objectid, c.copies, v.variants = 1 AS identical
FROM (SELECT objectid, count(*) AS copies FROM gtp GROUP BY objectid HAVING count(*) > 1) c
JOIN (SELECT objectid, count(*) AS variants FROM (SELECT DISTINCT * FROM gtp) GROUP BY objectid) v USING (objectid)
UNION ALL
SELECT 'adcp' AS table_name, c.objectid, c.copies, v.variants = 1 AS identical
FROM (SELECT objectid, count(*) AS copies FROM adcp GROUP BY objectid HAVING count(*) > 1) c
JOIN (SELECT objectid, count(*) AS variants FROM (SELECT DISTINCT * FROM adcp) GROUP BY objectid) v USING (objectid)
UNION ALL
SELECT 'ct' AS table_name, c.objectid, c.copies, v.variants = 1 AS identical
FROM (SELECT objectid, count(*) AS copies FROM ct GROUP BY objectid HAVING count(*) > 1) c
JOIN (SELECT objectid, count(*) AS variants FROM (SELECT DISTINCT * FROM ct) GROUP BY objectid) v USING (objectid)
