SELECT objectid, new_ct_service_group, CASE WHEN new_ct_service_group = 'yes' THEN new_ct_service_group_name ELSE ct_service_group END AS ct_service_group FROM ct
