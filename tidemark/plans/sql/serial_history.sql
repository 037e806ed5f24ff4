WITH visits AS (
    SELECT globalid, cmp_type, site AS site_submitted,
           CASE WHEN site = 'new' THEN satellite_short ELSE site END AS site
    FROM mooring
),
utr_joined AS (
    SELECT r.* REPLACE (
               COALESCE(r.utr_deployment, r.gps_name) AS utr_deployment,
               COALESCE(r.utr_service_group, r.new_utr_service_group_long) AS utr_service_group),
           r.utr_deployment AS sub_deployment, r.utr_service_group AS sub_group,
           v.cmp_type, v.site, v.site_submitted,
           v.cmp_type || '_' || v.site || '_' || COALESCE(r.utr_deployment, r.gps_name) || '_' || r.UTR_array_type AS unique_id
    FROM utr r JOIN visits v ON r.parentglobalid = v.globalid
),
utr_records AS (
    SELECT DISTINCT * FROM utr_joined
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
gtp_records AS (
    SELECT DISTINCT * FROM gtp_joined
),
ct_raw AS (
    SELECT r.*, r.ct_place AS sub_place, r.ct_deployment AS sub_deployment, r.ct_service_group AS sub_group,
           v.cmp_type, v.site, v.site_submitted
    FROM ct r JOIN visits v ON r.parentglobalid = v.globalid
),
ct_tributary AS (
    SELECT * REPLACE (CASE WHEN ct_place = 'tributary' THEN tributary_shortname ELSE ct_place END AS ct_place)
    FROM ct_raw
),
ct_token AS (
    SELECT *, ct_place IS NULL AS place_was_null,
           CASE WHEN ct_place IS NULL THEN string_split(ct_deployment, '_')[2] ELSE ct_place END AS place2
    FROM ct_tributary
),
ct_flagged AS (
    SELECT * REPLACE (place2 AS ct_place,
                      CASE WHEN new_ct_service_group = 'yes' THEN new_ct_service_group_name ELSE ct_service_group END AS ct_service_group)
    FROM ct_token
),
ct_joined AS (
    SELECT * EXCLUDE (place2) REPLACE (ct_service_group || '_' || ct_place AS ct_deployment),
           cmp_type || '_' || site || '_' || (ct_service_group || '_' || ct_place) AS unique_id
    FROM ct_flagged
),
ct_records AS (
    SELECT DISTINCT * FROM ct_joined
),
occ AS (
    SELECT DISTINCT * FROM (
    SELECT 'utr' AS family, objectid, 'HOBO_Pos_1' AS slot, NULLIF(CASE WHEN HOBO_Pos_1 LIKE '%.0' THEN left(HOBO_Pos_1, length(HOBO_Pos_1) - 2) ELSE HOBO_Pos_1 END, '') AS serial, utr_deployment AS deployment, deployment_date AS ddate FROM utr_records
    UNION ALL
    SELECT 'utr' AS family, objectid, 'HOBO_Pos_2' AS slot, NULLIF(CASE WHEN HOBO_Pos_2 LIKE '%.0' THEN left(HOBO_Pos_2, length(HOBO_Pos_2) - 2) ELSE HOBO_Pos_2 END, '') AS serial, utr_deployment AS deployment, deployment_date AS ddate FROM utr_records
    UNION ALL
    SELECT 'utr' AS family, objectid, 'HOBO_Pos_3' AS slot, NULLIF(CASE WHEN HOBO_Pos_3 LIKE '%.0' THEN left(HOBO_Pos_3, length(HOBO_Pos_3) - 2) ELSE HOBO_Pos_3 END, '') AS serial, utr_deployment AS deployment, deployment_date AS ddate FROM utr_records
    UNION ALL
    SELECT 'utr' AS family, objectid, 'HOBO_Pos_4' AS slot, NULLIF(CASE WHEN HOBO_Pos_4 LIKE '%.0' THEN left(HOBO_Pos_4, length(HOBO_Pos_4) - 2) ELSE HOBO_Pos_4 END, '') AS serial, utr_deployment AS deployment, deployment_date AS ddate FROM utr_records
    UNION ALL
    SELECT 'utr' AS family, objectid, 'HOBO_Pos_5' AS slot, NULLIF(CASE WHEN HOBO_Pos_5 LIKE '%.0' THEN left(HOBO_Pos_5, length(HOBO_Pos_5) - 2) ELSE HOBO_Pos_5 END, '') AS serial, utr_deployment AS deployment, deployment_date AS ddate FROM utr_records
    UNION ALL
    SELECT 'utr' AS family, objectid, 'HOBO_Pos_6' AS slot, NULLIF(CASE WHEN HOBO_Pos_6 LIKE '%.0' THEN left(HOBO_Pos_6, length(HOBO_Pos_6) - 2) ELSE HOBO_Pos_6 END, '') AS serial, utr_deployment AS deployment, deployment_date AS ddate FROM utr_records
    UNION ALL
    SELECT 'utr' AS family, objectid, 'HOBO_Pos_7' AS slot, NULLIF(CASE WHEN HOBO_Pos_7 LIKE '%.0' THEN left(HOBO_Pos_7, length(HOBO_Pos_7) - 2) ELSE HOBO_Pos_7 END, '') AS serial, utr_deployment AS deployment, deployment_date AS ddate FROM utr_records
    UNION ALL
    SELECT 'gtp' AS family, objectid, 'HOBO_SN' AS slot, NULLIF(CASE WHEN HOBO_SN LIKE '%.0' THEN left(HOBO_SN, length(HOBO_SN) - 2) ELSE HOBO_SN END, '') AS serial, gtp_deployment AS deployment, gtp_deployment_date AS ddate FROM gtp_records
    UNION ALL
    SELECT 'ct' AS family, objectid, 'ct_serial' AS slot, NULLIF(CASE WHEN ct_serial LIKE '%.0' THEN left(ct_serial, length(ct_serial) - 2) ELSE ct_serial END, '') AS serial, ct_deployment AS deployment, ct_deployment_date AS ddate FROM ct_records
    ) WHERE serial IS NOT NULL
)
SELECT serial, count(*) AS records, count(DISTINCT family || ':' || deployment) AS deployments,
       min(ddate) AS first_deployed, max(ddate) AS last_deployed
FROM occ GROUP BY serial
