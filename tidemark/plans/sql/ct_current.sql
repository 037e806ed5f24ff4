WITH visits AS (
    SELECT globalid, cmp_type, site AS site_submitted,
           CASE WHEN site = 'new' THEN satellite_short ELSE site END AS site
    FROM mooring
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
ct_cur AS (
    SELECT unique_id, objectid, globalid, parentglobalid, CreationDate, Creator, EditDate, Editor, cmp_type, site, ct_deployment, ct_place, tributary_shortname, ct_service_group, new_ct_service_group, new_ct_service_group_name, ct_latitude, ct_longitude, ct_serial, ct_battery, ct_deployment_date
    FROM (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY EditDate DESC NULLS FIRST, objectid DESC) AS rn
          FROM ct_joined)
    WHERE rn = 1
)
SELECT * FROM ct_cur
