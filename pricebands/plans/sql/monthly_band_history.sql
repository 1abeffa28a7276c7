-- Band of each variant at the end of every month.
SELECT * FROM monthly_bands
