WITH visits AS (
    SELECT globalid, CASE WHEN site = 'new' THEN satellite_short ELSE site END AS site FROM mooring
)
SELECT name, label, sites FROM adcp_deployment_list
UNION
SELECT r.adcp_deployment, r.adcp_station, v.site FROM adcp r JOIN visits v ON r.parentglobalid = v.globalid
