SELECT r.objectid, r.parentglobalid, r.gtp_deployment, m.globalid AS visit_globalid, m.cmp_type, m.site FROM gtp r JOIN mooring m ON r.parentglobalid = m.globalid
