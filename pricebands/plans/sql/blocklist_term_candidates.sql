-- Words of descriptions, and how often their listings are priced below the band.
WITH listed AS (
  SELECT DISTINCT post_id, description, price < lower_bound AS cheap
  FROM market_posts JOIN variant_bands USING (phone_model_id)
  WHERE is_original AND price BETWEEN 1000000 AND 200000000 AND price <> 1111111 AND description IS NOT NULL AND upper_bound IS NOT NULL
), overall AS (
  SELECT count(*) FILTER (cheap) / count(*) AS share FROM listed
), worded AS (
  SELECT DISTINCT post_id, cheap, lower(unnest(regexp_extract_all(description, '\p{L}+'))) AS word FROM listed
)
SELECT word, count(*) AS listings, count(*) FILTER (cheap) AS below, count(*) FILTER (cheap) / count(*) AS below_share,
       count(*) FILTER (cheap) / count(*) / nullif(any_value(share), 0) AS lift,
       regexp_matches(word, 'کپی|فروشی نیست|طرح|تستی|تست است|اقساطی') AS blocked
FROM worded, overall GROUP BY word
