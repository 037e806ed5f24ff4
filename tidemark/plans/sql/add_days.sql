SELECT objectid, adcp_deployment_date, adcp_deployment_date + INTERVAL 180 DAY AS retrieval_date FROM adcp
