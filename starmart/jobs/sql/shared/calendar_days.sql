SELECT (i + 1)::INTEGER AS date_key, DATE '2015-01-01' + i::INTEGER AS full_date
FROM range(2192) AS numbers(i)
