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
utr_cur AS (
    SELECT unique_id, objectid, globalid, parentglobalid, CreationDate, Creator, EditDate, Editor, cmp_type, site, utr_deployment, gps_name, utr_service_group, new_utr_service_group_long, station, UTR_array_type, latitude, longitude, HOBO_Pos_1, HOBO_Pos_2, HOBO_Pos_3, HOBO_Pos_4, HOBO_Pos_5, HOBO_Pos_6, HOBO_Pos_7, Accoustic_release_code, Acoustic_activation_date, deployment_date
    FROM (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY EditDate DESC NULLS FIRST, objectid DESC) AS rn
          FROM utr_joined)
    WHERE rn = 1
)
SELECT * FROM (
    SELECT unique_id, 1 AS position, utr_deployment, NULLIF(CASE WHEN HOBO_Pos_1 LIKE '%.0' THEN left(HOBO_Pos_1, length(HOBO_Pos_1) - 2) ELSE HOBO_Pos_1 END, '') AS serial FROM utr_cur WHERE unique_id IS NOT NULL
    UNION ALL
    SELECT unique_id, 2 AS position, utr_deployment, NULLIF(CASE WHEN HOBO_Pos_2 LIKE '%.0' THEN left(HOBO_Pos_2, length(HOBO_Pos_2) - 2) ELSE HOBO_Pos_2 END, '') AS serial FROM utr_cur WHERE unique_id IS NOT NULL
    UNION ALL
    SELECT unique_id, 3 AS position, utr_deployment, NULLIF(CASE WHEN HOBO_Pos_3 LIKE '%.0' THEN left(HOBO_Pos_3, length(HOBO_Pos_3) - 2) ELSE HOBO_Pos_3 END, '') AS serial FROM utr_cur WHERE unique_id IS NOT NULL
    UNION ALL
    SELECT unique_id, 4 AS position, utr_deployment, NULLIF(CASE WHEN HOBO_Pos_4 LIKE '%.0' THEN left(HOBO_Pos_4, length(HOBO_Pos_4) - 2) ELSE HOBO_Pos_4 END, '') AS serial FROM utr_cur WHERE unique_id IS NOT NULL
    UNION ALL
    SELECT unique_id, 5 AS position, utr_deployment, NULLIF(CASE WHEN HOBO_Pos_5 LIKE '%.0' THEN left(HOBO_Pos_5, length(HOBO_Pos_5) - 2) ELSE HOBO_Pos_5 END, '') AS serial FROM utr_cur WHERE unique_id IS NOT NULL
    UNION ALL
    SELECT unique_id, 6 AS position, utr_deployment, NULLIF(CASE WHEN HOBO_Pos_6 LIKE '%.0' THEN left(HOBO_Pos_6, length(HOBO_Pos_6) - 2) ELSE HOBO_Pos_6 END, '') AS serial FROM utr_cur WHERE unique_id IS NOT NULL
    UNION ALL
    SELECT unique_id, 7 AS position, utr_deployment, NULLIF(CASE WHEN HOBO_Pos_7 LIKE '%.0' THEN left(HOBO_Pos_7, length(HOBO_Pos_7) - 2) ELSE HOBO_Pos_7 END, '') AS serial FROM utr_cur WHERE unique_id IS NOT NULL
) WHERE serial IS NOT NULL
