WITH visits AS (
    SELECT globalid, cmp_type, site AS site_submitted,
           CASE WHEN site = 'new' THEN satellite_short ELSE site END AS site
    FROM mooring
),
adcp_joined AS (
    SELECT r.* REPLACE (COALESCE(r.adcp_deployment, r.adcp_gps_name) AS adcp_deployment),
           r.adcp_deployment AS sub_deployment,
           v.cmp_type, v.site, v.site_submitted,
           v.cmp_type || '_' || v.site || '_' || COALESCE(r.adcp_deployment, r.adcp_gps_name) AS unique_id
    FROM adcp r JOIN visits v ON r.parentglobalid = v.globalid
),
adcp_cur AS (
    SELECT unique_id, objectid, globalid, parentglobalid, CreationDate, Creator, EditDate, Editor, cmp_type, site, adcp_deployment, adcp_gps_name, adcp_station, ADCP_type, adcp_latitude, adcp_longitude, adcp_beacon_IMEI, adcp_acoustic_release_code, adcp_acoustic_activation_date, adcp_deployment_date
    FROM (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY EditDate DESC NULLS FIRST, objectid DESC) AS rn
          FROM adcp_joined)
    WHERE rn = 1
)
SELECT * FROM adcp_cur
