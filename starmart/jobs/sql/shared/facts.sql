SELECT * EXCLUDE (reason) FROM order_lines WHERE reason IS NULL
