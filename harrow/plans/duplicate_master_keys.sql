-- Business keys, trimmed and lower-cased, held by more than one master row.
SELECT lower(coalesce(trim(CustomerID), '')) AS customer_id,
       lower(coalesce(trim(LastName), '')) AS last_name,
       lower(coalesce(trim(FirstName), '')) AS first_name,
       CAST(count(*) AS BIGINT) AS row_count,
       list_sort(list(P_ID)) AS p_ids
FROM person_master
GROUP BY 1, 2, 3
HAVING count(*) > 1
