-- Every listing on every day since it was created, in the state its latest change by then gives it.
WITH posts AS (
  SELECT DISTINCT ON (post_id) post_id, phone_model_id, price, created_at::DATE AS created FROM market_posts
  WHERE created_at IS NOT NULL AND phone_model_id IS NOT NULL
), ending AS (
  SELECT greatest((SELECT max(created_at) FROM market_posts), (SELECT max(changed_at) FROM post_changes))::DATE AS last_day
), days AS (
  SELECT post_id, phone_model_id, price, unnest(generate_series(created, last_day, INTERVAL 1 DAY))::DATE AS day FROM posts, ending
), changes AS (
  SELECT post_id, changed_at::DATE AS changed, arg_max({'gone': is_deleted, 'price': price}, (changed_at, change_id)) AS state
  FROM post_changes GROUP BY ALL
), states AS (
  SELECT d.phone_model_id, d.day, coalesce(c.state.gone, FALSE) AS gone,
         CASE WHEN c.post_id IS NULL THEN d.price ELSE c.state.price END AS price
  FROM days d ASOF LEFT JOIN changes c ON d.post_id = c.post_id AND d.day >= c.changed
), judged AS (
  SELECT *, coalesce(NOT gone AND NOT isnan(price) AND price BETWEEN 1000000 AND 200000000 AND price <> 1111111, FALSE) AS valid
  FROM states
)
SELECT phone_model_id, day, count(*) FILTER (NOT gone) AS listings, count(*) FILTER (valid) AS priced,
       avg(price) FILTER (valid) AS mean_price
FROM judged GROUP BY phone_model_id, day
