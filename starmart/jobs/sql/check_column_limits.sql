SELECT table_name, column_name, count(over_limit) AS values_checked, count(*) FILTER (over_limit) AS violations
FROM sized_values
GROUP BY ALL
