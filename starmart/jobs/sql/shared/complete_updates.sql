SELECT * FROM raw_order_updates WHERE order_id IS NOT NULL AND order_status IS NOT NULL AND updated_at IS NOT NULL
