-- Bands of all variants at the end of every month, from the listings of six months, as the CTE `monthly_bands`.
dated AS (
  SELECT post_id, phone_model_id, price, created_at, date_trunc('month', created_at)::DATE AS posted
  FROM clean WHERE created_at IS NOT NULL
), all_months AS (
  SELECT unnest(generate_series((SELECT min(posted) FROM dated), (SELECT max(posted) FROM dated), INTERVAL 1 MONTH))::DATE AS month
), recent AS (
  SELECT m.month, d.phone_model_id, d.price, exp(-1e-1 * date_diff('month', d.posted, m.month)) AS weight
  FROM all_months m JOIN dated d ON d.posted BETWEEN m.month - INTERVAL 5 MONTH AND m.month
), monthly_limits AS (
  SELECT month, phone_model_id,
         round_even(sum(price * weight) / sum(weight) - 2e0 * stddev_samp(price), 0) AS lo,
         round_even(sum(price * weight) / sum(weight) + 2e0 * stddev_samp(price), 0) AS hi
  FROM recent GROUP BY ALL
), monthly_bands AS (
  SELECT phone_model_id, month,
         round_even(round_even(sum(price * weight) / sum(weight), 0) - 8e-1 * stddev_samp(price), 0) AS lower_bound,
         round_even(round_even(sum(price * weight) / sum(weight), 0) + 12e-1 * stddev_samp(price), 0) AS upper_bound,
         count(*) AS survivors
  FROM recent JOIN monthly_limits USING (month, phone_model_id) WHERE price BETWEEN lo AND hi
  GROUP BY ALL
), middles AS (
  SELECT phone_model_id, month, (lower_bound + upper_bound) / 2 AS mid FROM monthly_bands WHERE upper_bound IS NOT NULL
), moves AS (
  SELECT m.phone_model_id, m.month, p.mid AS prev_mid, m.mid, (m.mid - p.mid) / nullif(abs(p.mid), 0) * 100 AS change_pct
  FROM middles m LEFT JOIN middles p ON p.phone_model_id = m.phone_model_id AND p.month = m.month - INTERVAL 1 MONTH
)
