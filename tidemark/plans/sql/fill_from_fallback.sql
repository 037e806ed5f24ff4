SELECT objectid, utr_deployment, gps_name, COALESCE(utr_deployment, gps_name) AS deployment FROM utr
