-- Missing, blank and distinct values of each column of the listings.
WITH cells AS (
  SELECT unnest([
    {'c': 'post_id', 'v': post_id::VARCHAR, 'text': FALSE}, {'c': 'phone_id', 'v': phone_id::VARCHAR, 'text': FALSE},
    {'c': 'phone_model_id', 'v': phone_model_id::VARCHAR, 'text': FALSE}, {'c': 'ram', 'v': ram, 'text': TRUE},
    {'c': 'internal_memory', 'v': internal_memory, 'text': TRUE},
    {'c': 'price', 'v': CASE WHEN NOT isnan(price) THEN price::VARCHAR END, 'text': FALSE},
    {'c': 'is_original', 'v': is_original::VARCHAR, 'text': FALSE}, {'c': 'description', 'v': description, 'text': TRUE},
    {'c': 'created_at', 'v': created_at::VARCHAR, 'text': FALSE}], recursive := TRUE)
  FROM market_posts
)
SELECT c AS column_name, count(*) AS rows, count(*) - count(v) AS nulls,
       count(*) FILTER (text AND regexp_full_match(v, '\s*')) AS blanks, count(DISTINCT v) AS distinct_values
FROM cells GROUP BY c
