SELECT customer_id, contract, payment_method, monthly_charges, paperless_billing FROM subscribers
