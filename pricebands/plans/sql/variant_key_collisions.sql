-- Family, RAM and storage combinations held by several variant ids.
SELECT phone_id, ram, internal_memory, CAST(count(id) AS BIGINT) AS variants, min(id) AS min_id, max(id) AS max_id
FROM phone_models GROUP BY ALL HAVING count(id) > 1
