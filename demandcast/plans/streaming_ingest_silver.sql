-- Silver content after every trip file arrived: raw rows unchanged plus month.
SELECT *, replace(load_month, '-', '_') AS month FROM trips
