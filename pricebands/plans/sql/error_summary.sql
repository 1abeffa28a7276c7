-- Listing-weighted mean and sample deviation of the band error.
SELECT CAST(listings AS BIGINT) AS listings, mean_error, std FROM summary
