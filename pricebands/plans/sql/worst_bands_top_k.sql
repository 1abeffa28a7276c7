-- The twenty bands farthest from their targets.
WITH report AS (
  SELECT DISTINCT phone_model_id, nickname, ram, internal_memory, phone_id, lower_bound, upper_bound, lower_error, upper_error, error
  FROM scores WHERE error IS NOT NULL
)
SELECT row_number() OVER (ORDER BY error DESC, phone_model_id, lower_bound, upper_bound) AS rank,
       phone_model_id, nickname, lower_bound, upper_bound, error
FROM report ORDER BY rank LIMIT 20
