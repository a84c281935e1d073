SELECT * FROM schedule WHERE start_time BETWEEN DATE '2023-09-01' AND DATE '2023-10-16'
