SELECT lot_id, product_id,
       count(*) FILTER (dangles) AS released, coalesce(sum(qty) FILTER (dangles), 0) AS released_qty,
       count(*) FILTER (NOT dangles) AS remaining, coalesce(sum(qty) FILTER (NOT dangles), 0) AS remaining_qty
FROM (SELECT *, (owner_id IN (FROM reservation_owners)) IS NOT TRUE AS dangles FROM movements WHERE movement_type = 26)
GROUP BY lot_id, product_id
HAVING released > 0
