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
),
adcp_base AS (
    SELECT DISTINCT adcp_deployment AS adcp_deployments, adcp_station AS adcp_longname, ADCP_type,
           adcp_latitude AS latitude, adcp_longitude AS longitude, adcp_beacon_IMEI AS beacon_IMEI,
           adcp_acoustic_release_code AS acoustic_release_code,
           adcp_acoustic_activation_date AS acoustic_activation_date,
           adcp_deployment_date AS deployment_date
    FROM adcp_cur
),
adcp_details AS (
    SELECT *, deployment_date + INTERVAL 180 DAY AS retrieval_date, date_diff('microsecond', TIMESTAMP '2025-03-01 00:00:00', deployment_date + INTERVAL 180 DAY) / 86400000000.0 AS days_retrieval,
           CAST(CASE WHEN date_diff('microsecond', TIMESTAMP '2025-03-01 00:00:00', deployment_date + INTERVAL 180 DAY) / 86400000000.0 <= 1 THEN 6 WHEN date_diff('microsecond', TIMESTAMP '2025-03-01 00:00:00', deployment_date + INTERVAL 180 DAY) / 86400000000.0 <= 7 THEN 5 WHEN date_diff('microsecond', TIMESTAMP '2025-03-01 00:00:00', deployment_date + INTERVAL 180 DAY) / 86400000000.0 <= 14 THEN 4
                 WHEN date_diff('microsecond', TIMESTAMP '2025-03-01 00:00:00', deployment_date + INTERVAL 180 DAY) / 86400000000.0 <= 21 THEN 3 WHEN date_diff('microsecond', TIMESTAMP '2025-03-01 00:00:00', deployment_date + INTERVAL 180 DAY) / 86400000000.0 <= 28 THEN 2 WHEN date_diff('microsecond', TIMESTAMP '2025-03-01 00:00:00', deployment_date + INTERVAL 180 DAY) / 86400000000.0 > 28 THEN 1 END AS INTEGER) AS Retrieval_Clas
    FROM adcp_base
)
SELECT * FROM adcp_details
