-- Band error of each family, weighted by listings.
SELECT phone_id, nickname, count(DISTINCT phone_model_id) AS variants, CAST(sum(n) AS BIGINT) AS listings,
       sum(n * error) / sum(n) AS mean_error, max(error) AS worst_error
FROM scores WHERE error IS NOT NULL GROUP BY phone_id, nickname
