length(order_id) <= 20 AND coalesce(length(customer_id), 0) <= 20 AND coalesce(length(product_id), 0) <= 20
