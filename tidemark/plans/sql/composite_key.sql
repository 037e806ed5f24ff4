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
)
SELECT DISTINCT objectid, unique_id FROM utr_records
