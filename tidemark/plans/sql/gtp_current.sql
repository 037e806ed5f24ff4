WITH visits AS (
    SELECT globalid, cmp_type, site AS site_submitted,
           CASE WHEN site = 'new' THEN satellite_short ELSE site END AS site
    FROM mooring
),
gtp_joined AS (
    SELECT r.* REPLACE (
               COALESCE(r.gtp_deployment, r.gtp_gps_name) AS gtp_deployment,
               COALESCE(r.gtp_service_group, r.new_gtp_service_group_name) AS gtp_service_group),
           r.gtp_deployment AS sub_deployment, r.gtp_service_group AS sub_group,
           v.cmp_type, v.site, v.site_submitted,
           v.cmp_type || '_' || v.site || '_' || COALESCE(r.gtp_deployment, r.gtp_gps_name) AS unique_id
    FROM gtp r JOIN visits v ON r.parentglobalid = v.globalid
),
gtp_cur AS (
    SELECT unique_id, objectid, globalid, parentglobalid, CreationDate, Creator, EditDate, Editor, cmp_type, site, gtp_deployment, gtp_gps_name, gtp_service_group, new_gtp_service_group_name, gtp_station, gtp_latitude, gtp_longitude, HOBO_SN, gtp_deployment_date
    FROM (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY EditDate DESC NULLS FIRST, objectid DESC) AS rn
          FROM gtp_joined)
    WHERE rn = 1
)
SELECT * FROM gtp_cur
