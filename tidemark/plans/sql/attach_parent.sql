SELECT r.objectid, r.globalid, r.CreationDate, r.Creator, r.EditDate, r.Editor, r.parentglobalid,
       r.adcp_deployment, r.adcp_gps_name, r.adcp_station, r.ADCP_type, r.adcp_latitude, r.adcp_longitude,
       r.adcp_beacon_IMEI, r.adcp_acoustic_release_code, r.adcp_acoustic_activation_date, r.adcp_deployment_date,
       m.cmp_type, m.site, m.satellite_short, m.satellite_long, m.comments
FROM adcp r JOIN mooring m ON r.parentglobalid = m.globalid
