-- Catalogue variants that agree with a listing whose own variant is missing or unknown.
WITH lost AS (
  SELECT *, nullif(lower(regexp_replace(ram, '\s+', '', 'g')), '') AS r, nullif(lower(regexp_replace(internal_memory, '\s+', '', 'g')), '') AS s
  FROM posts WHERE phone_model_id IS NULL OR phone_model_id NOT IN (SELECT id FROM phone_models)
), known AS (
  SELECT id, phone_id, nullif(lower(regexp_replace(ram, '\s+', '', 'g')), '') AS r, nullif(lower(regexp_replace(internal_memory, '\s+', '', 'g')), '') AS s
  FROM phone_models
)
SELECT l.post_id, l.phone_id, l.ram, l.internal_memory, count(k.id) AS candidates, CASE WHEN count(k.id) = 1 THEN min(k.id) END AS recovered_id
FROM lost l LEFT JOIN known k ON k.phone_id = l.phone_id AND coalesce(k.r = l.r, TRUE) AND coalesce(k.s = l.s, TRUE)
GROUP BY ALL
