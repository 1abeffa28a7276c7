-- Trimmed recency-weighted band of every family of the catalogue, over the listings of all its variants.
WITH owned AS (
  SELECT m.phone_id, aged.* FROM aged JOIN phone_models m ON m.id = aged.phone_model_id
), limits AS (
  SELECT phone_id,
         round_even(sum(price * weight) / sum(weight) - 2e0 * stddev_samp(price), 0) AS lo,
         round_even(sum(price * weight) / sum(weight) + 2e0 * stddev_samp(price), 0) AS hi
  FROM owned GROUP BY phone_id
)
SELECT phone_id,
       round_even(round_even(sum(price * weight) / sum(weight), 0) - 8e-1 * stddev_samp(price), 0) AS lower_bound,
       round_even(round_even(sum(price * weight) / sum(weight), 0) + 12e-1 * stddev_samp(price), 0) AS upper_bound,
       count(DISTINCT phone_model_id) AS variants, count(*) AS survivors
FROM owned JOIN limits USING (phone_id) WHERE price BETWEEN lo AND hi GROUP BY phone_id
