SELECT * FROM movements WHERE movement_type = 37
