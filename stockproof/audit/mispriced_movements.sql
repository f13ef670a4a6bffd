SELECT * FROM (${priced_movements}) WHERE abs(qty) > 0.9 AND abs(price_error) > 0.2 * abs(qty::DECIMAL(19, 6))
