-- How much dearer each variant is than the cheapest of its family.
WITH priced AS (
  SELECT m.phone_id, m.id AS phone_model_id, m.ram, m.internal_memory, (lower_bound + upper_bound) / 2 AS mid
  FROM variant_bands b JOIN phone_models m ON m.id = b.phone_model_id WHERE upper_bound IS NOT NULL
), based AS (
  SELECT *, min(mid) OVER (PARTITION BY phone_id) AS base_mid FROM priced
)
SELECT *, CASE WHEN base_mid > 0 THEN (mid / base_mid - 1) * 100 END AS premium_pct FROM based
