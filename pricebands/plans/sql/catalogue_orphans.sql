-- Variants whose family is missing from the family table.
SELECT id, phone_id, ram, internal_memory FROM phone_models m
WHERE NOT EXISTS (SELECT 1 FROM phone_main f WHERE f.phone_id = m.phone_id)
