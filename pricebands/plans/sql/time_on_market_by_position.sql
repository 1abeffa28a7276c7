-- Share of listings that are still up after so many days, for each position of their price in the band.
WITH ending AS (
  SELECT greatest((SELECT max(created_at) FROM market_posts), (SELECT max(changed_at) FROM post_changes)) AS last
), priced AS (
  SELECT DISTINCT post_id, created_at,
         CASE WHEN price < lower_bound THEN 'below' WHEN price > upper_bound THEN 'above' ELSE 'within' END AS position
  FROM clean JOIN variant_bands USING (phone_model_id) WHERE upper_bound IS NOT NULL AND created_at IS NOT NULL
), ages AS (
  SELECT position, coalesce(is_deleted, FALSE) AS gone,
         greatest(floor(epoch(CASE WHEN is_deleted THEN changed_at ELSE last END - created_at) / 86400), 0)::INTEGER AS age
  FROM priced LEFT JOIN latest USING (post_id), ending
), days AS (
  SELECT position, age AS day, count(*) AS withdrawn FROM ages WHERE gone GROUP BY ALL
), risks AS (
  SELECT d.position, d.day, d.withdrawn, count(*) AS at_risk
  FROM days d JOIN ages a ON a.position = d.position AND a.age >= d.day GROUP BY ALL
)
SELECT position, day, at_risk, withdrawn,
       product(1 - withdrawn / at_risk) OVER (PARTITION BY position ORDER BY day) AS still_up
FROM risks
