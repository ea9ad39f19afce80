-- A loan's states in two consecutive calendar months, as the structs earlier and later.
SELECT earlier.id, earlier, later
FROM month_ends AS earlier
JOIN month_ends AS later ON later.id = earlier.id AND later.month = earlier.month + INTERVAL 1 MONTH
