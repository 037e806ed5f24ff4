SELECT objectid, date_diff('microsecond', TIMESTAMP '2025-03-01 00:00:00', ct_deployment_date + INTERVAL 180 DAY) / 86400000000.0 AS days_retrieval FROM ct
