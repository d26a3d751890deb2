SELECT * FROM prepared_products
