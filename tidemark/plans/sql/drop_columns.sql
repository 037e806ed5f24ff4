SELECT objectid, globalid, CreationDate, EditDate, cmp_type, site, satellite_short, satellite_long FROM mooring
