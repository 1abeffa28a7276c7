-- Trimmed recency-weighted bands of all variants from clean listings, as the CTE `variant_bands`.
newest AS (
  SELECT max(created_at) AS a FROM clean
), aged AS (
  SELECT phone_model_id, price, exp(-1e-1 * ((year(a) - year(created_at)) * 12 + month(a) - month(created_at))) AS weight
  FROM clean, newest
), variant_limits AS (
  SELECT phone_model_id,
         round_even(sum(price * weight) / sum(weight) - 2e0 * stddev_samp(price), 0) AS lo,
         round_even(sum(price * weight) / sum(weight) + 2e0 * stddev_samp(price), 0) AS hi
  FROM aged GROUP BY phone_model_id
), survivors AS (
  SELECT aged.* FROM aged JOIN variant_limits USING (phone_model_id) WHERE price BETWEEN lo AND hi
), variant_bands AS (
  SELECT phone_model_id,
         round_even(round_even(sum(price * weight) / sum(weight), 0) - 8e-1 * stddev_samp(price), 0) AS lower_bound,
         round_even(round_even(sum(price * weight) / sum(weight), 0) + 12e-1 * stddev_samp(price), 0) AS upper_bound,
         count(*) AS preprocess_posts_count
  FROM survivors GROUP BY phone_model_id
)
