SELECT *
FROM lots
WHERE round(qty, 3) = round(received_qty, 3)
  AND round(qty, 3) = round(on_hand_qty, 3)
  AND round(initial_value, 2) <> round(current_value, 2)
