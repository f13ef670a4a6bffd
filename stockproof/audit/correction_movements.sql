SELECT * FROM movements WHERE movement_type = 37 AND movement_subtype = 89 AND flags IN (16, 20)
