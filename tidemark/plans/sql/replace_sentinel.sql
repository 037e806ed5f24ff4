SELECT objectid, CASE WHEN site = 'new' THEN satellite_short ELSE site END AS site FROM mooring
