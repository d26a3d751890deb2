SELECT *, if(table_name = 'dw.dim_payment_type', (SELECT count(DISTINCT payment_type) FROM raw_payments), 0) AS row_count
FROM (
    VALUES ('dw.dim_date', 'date_key', 13), ('dw.dim_customer', 'customer_key', 11),
           ('dw.dim_product', 'product_key', 14), ('dw.dim_seller', 'seller_key', 5),
           ('dw.dim_payment_type', 'payment_type_key', 2), ('dw.fact_orders', 'order_key', 18),
           ('dw.fact_returns', 'return_key', 9), ('dw.etl_audit_log', 'log_id', 9)
) AS declared(table_name, key_column, column_count)
