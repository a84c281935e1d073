SELECT * FROM classes WHERE year(date) = 2023 AND month(date) BETWEEN 7 AND 12
