SELECT objectid, ct_deployment, string_split(ct_deployment, '_')[2] AS token FROM ct
