-- Bands of all variants in the logarithm of the price, their level drawn towards that of the family and their spread towards
-- that of the market.
WITH survived AS (
  SELECT phone_model_id, price, weight FROM survivors
  UNION ALL SELECT phone_model_id, min(price), min(weight) FROM aged GROUP BY phone_model_id HAVING count(*) = 1
), owned AS (
  SELECT m.phone_id, phone_model_id, ln(price) AS y, weight FROM survived JOIN phone_models m ON m.id = phone_model_id WHERE weight IS NOT NULL
), variants AS (
  SELECT phone_id, phone_model_id, count(*) AS n, sum(y * weight) / sum(weight) AS a, var_pop(y) * count(*) AS q FROM owned GROUP BY ALL
), families AS (
  SELECT phone_id, sum(n * a) / sum(n) AS fa, sum(n * n) / sum(n) AS s FROM variants GROUP BY phone_id
), whole AS (
  SELECT sum(n) AS rows, count(*) AS v, (SELECT count(*) FROM families) AS f, (SELECT sum(s) FROM families) AS s,
         coalesce(sum(q) / nullif(sum(n) - count(*), 0), 0) AS w, sum(n * (a - fa) ^ 2) AS spread
  FROM variants JOIN families USING (phone_id)
), market AS (
  SELECT w, greatest(coalesce((spread - (v - f) * w) / nullif(rows - s, 0), 0), 0) AS b FROM whole
), pooled AS (
  SELECT phone_model_id, n, fa + (a - fa) * coalesce(b / nullif(b + w / n, 0), 0) AS c, sqrt((q + 4 * w) / (n + 3)) AS s
  FROM variants JOIN families USING (phone_id), market
)
SELECT phone_model_id, n AS listings, round_even(exp(c - 8e-1 * s), 0) AS lower_bound, round_even(exp(c + 12e-1 * s), 0) AS upper_bound
FROM pooled
