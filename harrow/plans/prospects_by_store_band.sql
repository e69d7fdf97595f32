-- Prospects per store (location as stored) and age band; band NA and NULL locations left out.
SELECT location AS store,
       CASE WHEN Age_B BETWEEN 60 AND 69 THEN '60-69' ELSE '70+' END AS age_Group,
       CAST(count(*) AS BIGINT) AS cnt
FROM prospect_pool
WHERE location IS NOT NULL AND Age_B >= 60
GROUP BY 1, 2
