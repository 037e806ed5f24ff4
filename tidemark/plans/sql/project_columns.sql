SELECT objectid, utr_deployment, station, UTR_array_type, Acoustic_activation_date FROM utr
