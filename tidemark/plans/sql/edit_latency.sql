SELECT 'mooring' AS table_name, count(*) AS records, avg(h) AS mean_hours, max(h) AS max_hours, count(*) FILTER (WHERE h > 24) AS late_edits
FROM (SELECT DISTINCT objectid, date_diff('microsecond', CreationDate, EditDate) / 3600000000.0 AS h FROM mooring WHERE EditDate IS NOT NULL)
UNION ALL
SELECT 'utr' AS table_name, count(*) AS records, avg(h) AS mean_hours, max(h) AS max_hours, count(*) FILTER (WHERE h > 24) AS late_edits
FROM (SELECT DISTINCT objectid, date_diff('microsecond', CreationDate, EditDate) / 3600000000.0 AS h FROM utr WHERE EditDate IS NOT NULL)
UNION ALL
SELECT 'gtp' AS table_name, count(*) AS records, avg(h) AS mean_hours, max(h) AS max_hours, count(*) FILTER (WHERE h > 24) AS late_edits
FROM (SELECT DISTINCT objectid, date_diff('microsecond', CreationDate, EditDate) / 3600000000.0 AS h FROM gtp WHERE EditDate IS NOT NULL)
UNION ALL
SELECT 'adcp' AS table_name, count(*) AS records, avg(h) AS mean_hours, max(h) AS max_hours, count(*) FILTER (WHERE h > 24) AS late_edits
FROM (SELECT DISTINCT objectid, date_diff('microsecond', CreationDate, EditDate) / 3600000000.0 AS h FROM adcp WHERE EditDate IS NOT NULL)
UNION ALL
SELECT 'ct' AS table_name, count(*) AS records, avg(h) AS mean_hours, max(h) AS max_hours, count(*) FILTER (WHERE h > 24) AS late_edits
FROM (SELECT DISTINCT objectid, date_diff('microsecond', CreationDate, EditDate) / 3600000000.0 AS h FROM ct WHERE EditDate IS NOT NULL)
