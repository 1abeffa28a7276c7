-- Listings with a variant that pass every quality rule, with the starting and clean counts of
-- their variant. Shared by the statements of this folder as the CTE `clean`.
loaded AS (
  SELECT *, count(*) OVER (PARTITION BY phone_model_id) AS beginning_posts_count
  FROM market_posts WHERE phone_model_id IS NOT NULL
), flagged AS (
  SELECT *, (coalesce(is_original, false)
             AND price IS NOT NULL AND NOT isnan(price) AND price <> 0
             AND price BETWEEN 1000000 AND 200000000 AND price <> 1111111
             AND (description IS NULL OR NOT (
                  contains(description, 'کپی') OR contains(description, 'فروشی نیست')
                  OR contains(description, 'طرح') OR contains(description, 'تستی')
                  OR contains(description, 'تست است') OR contains(description, 'اقساطی')))) AS is_clean
  FROM loaded
), clean AS (
  SELECT post_id, phone_id, phone_model_id, ram, internal_memory, price, is_original, description,
         created_at, beginning_posts_count,
         count(*) OVER (PARTITION BY phone_model_id) AS cleaned_posts_count
  FROM flagged WHERE is_clean
)
