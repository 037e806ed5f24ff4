SELECT CASE WHEN site = 'new' THEN satellite_short ELSE site END AS site,
       cmp_type, CAST(date_trunc('month', CreationDate) AS DATE) AS month, count(*) AS visits
FROM mooring GROUP BY ALL
