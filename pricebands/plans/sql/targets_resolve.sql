-- Target bands keyed by variant.
SELECT * FROM targets
