SELECT * EXCLUDE (settled) FROM slot_start WHERE settled
