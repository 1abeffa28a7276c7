-- The band job after cleaning, as CTEs: targets, enriched, weighted, trimmed, estimate, scores.
targets AS (
  SELECT m.id AS phone_model_id, t.nickname, t.ram, t.internal_memory, f.phone_id,
         CAST(replace(t.lower_text, ',', '') AS DOUBLE) AS reference_lower_bound,
         CAST(replace(t.upper_text, ',', '') AS DOUBLE) AS reference_upper_bound
  FROM price_targets t
  JOIN phone_main f ON t.nickname = f.nickname
  JOIN phone_models m ON m.phone_id = f.phone_id AND m.internal_memory = t.internal_memory
                     AND m.ram IS NOT DISTINCT FROM t.ram
  WHERE t.importance IS DISTINCT FROM 'ignore'
), enriched AS (
  SELECT t.nickname, t.ram, t.internal_memory, c.phone_id, c.phone_model_id, c.price, c.created_at,
         c.description, t.reference_lower_bound, t.reference_upper_bound, c.cleaned_posts_count,
         c.beginning_posts_count
  FROM clean c JOIN targets t ON c.phone_model_id = t.phone_model_id AND c.phone_id = t.phone_id
), anchor AS (
  SELECT max(created_at) AS a FROM enriched
), weighted AS (
  SELECT e.*, CAST((year(a) - year(created_at)) * 12 + month(a) - month(created_at) AS INTEGER) AS month_diff,
         exp(-1e-1 * ((year(a) - year(created_at)) * 12 + month(a) - month(created_at))) AS weight
  FROM enriched e, anchor
), limits AS (
  SELECT phone_model_id,
         round_even(sum(price * weight) / sum(weight) - 2e0 * stddev_samp(price), 0) AS lo,
         round_even(sum(price * weight) / sum(weight) + 2e0 * stddev_samp(price), 0) AS hi
  FROM weighted GROUP BY phone_model_id
), trimmed AS (
  SELECT w.*, count(*) OVER (PARTITION BY w.phone_model_id) AS preprocess_posts_count
  FROM weighted w JOIN limits l ON w.phone_model_id = l.phone_model_id
  WHERE w.price BETWEEN l.lo AND l.hi
), variant_stats AS (
  SELECT phone_model_id, round_even(sum(price * weight) / sum(weight), 0) AS m, stddev_samp(price) AS s
  FROM trimmed GROUP BY phone_model_id
), band_rows AS (
  SELECT phone_model_id, nickname, phone_id, ram, internal_memory, reference_lower_bound,
         reference_upper_bound, count(*) AS n, max(beginning_posts_count) AS beginning_posts_count,
         max(cleaned_posts_count) AS cleaned_posts_count, max(preprocess_posts_count) AS preprocess_posts_count
  FROM trimmed GROUP BY ALL
), estimate AS (
  SELECT b.phone_model_id, b.nickname, b.phone_id, b.ram, b.internal_memory, b.reference_lower_bound,
         b.reference_upper_bound,
         round_even(round_even(v.m - 8e-1 * v.s, 0) * coalesce(o.lower_factor, 1e0), 0) AS lower_bound,
         round_even(round_even(v.m + 12e-1 * v.s, 0) * coalesce(o.upper_factor, 1e0), 0) AS upper_bound,
         b.n, b.beginning_posts_count, b.cleaned_posts_count, b.preprocess_posts_count
  FROM band_rows b JOIN variant_stats v ON b.phone_model_id = v.phone_model_id
  LEFT JOIN band_overrides o ON o.phone_model_id = b.phone_model_id
), scores AS (
  SELECT *, (lower_error + upper_error) / 2 AS error FROM (
    SELECT *, CASE WHEN lower_bound <> 0 THEN abs(reference_lower_bound / lower_bound * 100 - 100) END AS lower_error,
              CASE WHEN upper_bound <> 0 THEN abs(reference_upper_bound / upper_bound * 100 - 100) END AS upper_error
    FROM estimate)
), summary_mean AS (
  SELECT CAST(sum(n) AS BIGINT) AS listings, sum(n * error) / sum(n) AS mean_error FROM scores WHERE error IS NOT NULL
), summary AS (
  SELECT coalesce(listings, 0) AS listings, mean_error,
         CASE WHEN listings >= 2 THEN sqrt((SELECT sum(n * (error - mean_error) ^ 2) FROM scores WHERE error IS NOT NULL) / (listings - 1)) END AS std
  FROM summary_mean
)
