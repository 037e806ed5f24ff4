SELECT objectid, globalid, CreationDate, Creator, EditDate, Editor, cmp_type, site, satellite_short, satellite_long, comments FROM mooring
