-- Where the price of each listing lies in the band of its variant.
SELECT DISTINCT post_id, phone_model_id, price, lower_bound, upper_bound,
       CASE WHEN price < lower_bound THEN 'below' WHEN price > upper_bound THEN 'above' ELSE 'within' END AS position
FROM clean JOIN variant_bands USING (phone_model_id) WHERE upper_bound IS NOT NULL
