SELECT o.*, p.payment_sequential, p.payment_type, p.payment_installments, p.payment_value,
       c.customer_unique_id, c.customer_zip_code_prefix, c.customer_city, c.customer_state
FROM shop_orders o LEFT JOIN order_payments p ON p.order_id = o.order_id LEFT JOIN shop_customers c ON c.customer_id = o.customer_id
