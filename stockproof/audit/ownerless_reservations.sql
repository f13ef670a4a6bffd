SELECT * FROM movements ANTI JOIN reservation_owners USING (owner_id) WHERE movement_type = 26
