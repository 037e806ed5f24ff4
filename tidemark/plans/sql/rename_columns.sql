SELECT objectid, utr_deployment AS name, station AS label FROM utr
