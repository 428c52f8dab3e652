SELECT customer_id, tenure, monthly_charges, total_charges FROM subscribers
