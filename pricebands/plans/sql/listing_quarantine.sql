-- Rejected listings with the first rule they break.
SELECT post_id, phone_model_id, price, reason FROM (
  SELECT *, CASE
    WHEN phone_model_id IS NULL THEN 'no_variant'
    WHEN NOT coalesce(is_original, false) THEN 'not_original'
    WHEN price IS NULL OR isnan(price) THEN 'price_missing'
    WHEN price = 0 THEN 'price_zero'
    WHEN price NOT BETWEEN 1000000 AND 200000000 THEN 'price_out_of_range'
    WHEN price = 1111111 THEN 'price_placeholder'
    WHEN contains(description, 'کپی') OR contains(description, 'فروشی نیست') OR contains(description, 'طرح')
      OR contains(description, 'تستی') OR contains(description, 'تست است') OR contains(description, 'اقساطی')
      THEN 'blocked_text' END AS reason
  FROM market_posts) WHERE reason IS NOT NULL
