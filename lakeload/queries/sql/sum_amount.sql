SELECT sum(number) AS total_amount FROM stored
