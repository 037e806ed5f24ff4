SELECT DISTINCT gtp_deployment, gtp_station, gtp_service_group FROM gtp
