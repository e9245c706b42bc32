-- Silver copy of load month 2016_01: raw rows unchanged plus month.
SELECT *, replace(load_month, '-', '_') AS month FROM trips WHERE load_month = '2016-01'
