-- Change of each variant's band midpoint from the month before.
SELECT phone_model_id, month, mid, prev_mid, change_pct FROM moves
