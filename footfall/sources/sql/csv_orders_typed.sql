SELECT * FROM uploaded_orders
