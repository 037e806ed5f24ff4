SELECT utr_deployment, objectid, EditDate FROM (
    SELECT *, row_number() OVER (PARTITION BY utr_deployment ORDER BY EditDate DESC NULLS FIRST, objectid DESC) AS rn FROM utr
) WHERE rn = 1
