SELECT * FROM (${rides_history})
WHERE valid_from <= TIMESTAMP '2024-11-03 21:30:00' AND coalesce(valid_to > TIMESTAMP '2024-11-03 21:30:00', TRUE)
