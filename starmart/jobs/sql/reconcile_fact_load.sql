WITH matched AS (
    SELECT *, (SELECT count(*) FROM raw_orders o WHERE o.order_id = i.order_id) AS order_rows FROM raw_order_items i
), counted(extract_date, kind, times, price) AS (
    SELECT extract_date, 'item', 1, price FROM matched
    UNION ALL SELECT extract_date, 'orphan', 1, price FROM matched WHERE order_rows = 0
    UNION ALL SELECT extract_date, 'extra', order_rows - 1, price FROM matched WHERE order_rows > 1
    UNION ALL SELECT extract_date, if(reason IS NULL, 'loaded', 'rejected'), 1, price FROM order_lines
)
SELECT extract_date,
       count(*) FILTER (kind = 'item') AS item_rows,
       count(*) FILTER (kind = 'orphan') AS orphan_rows,
       coalesce(sum(times) FILTER (kind = 'extra'), 0)::BIGINT AS extra_lines,
       count(*) FILTER (kind = 'loaded') AS loaded_lines,
       count(*) FILTER (kind = 'rejected') AS rejected_lines,
       coalesce(sum(price) FILTER (kind = 'item'), 0)::DECIMAL(20, 2) AS item_price,
       coalesce(sum(price) FILTER (kind = 'orphan'), 0)::DECIMAL(20, 2) AS orphan_price,
       coalesce(sum(price * times) FILTER (kind = 'extra'), 0)::DECIMAL(20, 2) AS extra_price,
       coalesce(sum(price) FILTER (kind = 'loaded'), 0)::DECIMAL(20, 2) AS loaded_price,
       coalesce(sum(price) FILTER (kind = 'rejected'), 0)::DECIMAL(20, 2) AS rejected_price
FROM counted
GROUP BY ALL
