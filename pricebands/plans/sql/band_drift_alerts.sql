-- Band midpoints that moved by more than a tenth within a month.
SELECT * FROM moves WHERE abs(mid - prev_mid) > 0.1 * abs(prev_mid) AND prev_mid <> 0
