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
adcp_joined AS (
    SELECT r.* REPLACE (COALESCE(r.adcp_deployment, r.adcp_gps_name) AS adcp_deployment),
           r.adcp_deployment AS sub_deployment,
           v.cmp_type, v.site, v.site_submitted,
           v.cmp_type || '_' || v.site || '_' || COALESCE(r.adcp_deployment, r.adcp_gps_name) AS unique_id
    FROM adcp r JOIN visits v ON r.parentglobalid = v.globalid
),
adcp_records AS (
    SELECT DISTINCT * FROM adcp_joined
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
counts AS (
    SELECT 'utr' AS family, unique_id, count(*) AS n FROM utr_records GROUP BY unique_id
    UNION ALL
    SELECT 'gtp' AS family, unique_id, count(*) AS n FROM gtp_records GROUP BY unique_id
    UNION ALL
    SELECT 'adcp' AS family, unique_id, count(*) AS n FROM adcp_records GROUP BY unique_id
    UNION ALL
    SELECT 'ct' AS family, unique_id, count(*) AS n FROM ct_records GROUP BY unique_id
),
shares AS (
    SELECT family, unique_id, n / sum(n) OVER (PARTITION BY family) AS share FROM counts
)
SELECT * FROM shares WHERE share >= 0.01
