WITH sites AS (
    SELECT name, label FROM site_list
    UNION
    SELECT satellite_short AS name, satellite_long AS label FROM mooring
    WHERE satellite_short IS NOT NULL AND satellite_long IS NOT NULL
)
SELECT name, count(DISTINCT label) AS label_count, list_sort(list(DISTINCT label)) AS labels
FROM sites WHERE label IS NOT NULL
GROUP BY name HAVING count(DISTINCT label) >= 2
