SELECT adcp_deployment, row_number() OVER (ORDER BY first_id) AS position FROM (
    SELECT adcp_deployment, min(objectid) AS first_id FROM adcp GROUP BY adcp_deployment
)
