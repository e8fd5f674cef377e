length(customer_id) <= 20 AND coalesce(length(first_name), 0) <= 100 AND coalesce(length(last_name), 0) <= 100
AND coalesce(length(email), 0) <= 255 AND coalesce(length(state), 0) <= 2
