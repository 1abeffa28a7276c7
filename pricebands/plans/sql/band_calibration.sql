-- Clean listings below, inside and above the band of their variant.
SELECT phone_model_id, count(*) AS listings, count(*) FILTER (price < lower_bound) AS below,
       count(*) FILTER (price BETWEEN lower_bound AND upper_bound) AS inside, count(*) FILTER (price > upper_bound) AS above,
       count(*) FILTER (price BETWEEN lower_bound AND upper_bound) / count(*) AS inside_share
FROM clean JOIN variant_bands USING (phone_model_id) WHERE upper_bound IS NOT NULL GROUP BY phone_model_id
