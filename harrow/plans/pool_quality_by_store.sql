-- Per canonical store: rows, rows with a differently written location, NULL and implausible ages, repeated rows.
WITH copies AS (
  SELECT prospect_id, location, Age_B, loaded_on, count(*) AS n
  FROM prospect_pool
  GROUP BY ALL
)
SELECT upper(trim(location)) AS store,
       CAST(sum(n) AS BIGINT) AS rows,
       CAST(sum(CASE WHEN location <> upper(trim(location)) THEN n ELSE 0 END) AS BIGINT) AS variant_location_rows,
       CAST(sum(CASE WHEN Age_B IS NULL THEN n ELSE 0 END) AS BIGINT) AS null_age_rows,
       CAST(sum(CASE WHEN Age_B < 1 OR Age_B > 120 THEN n ELSE 0 END) AS BIGINT) AS implausible_age_rows,
       CAST(sum(n - 1) AS BIGINT) AS repeated_rows
FROM copies
GROUP BY 1
