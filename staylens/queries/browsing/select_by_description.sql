SELECT customer_id, online_security, online_backup, device_protection, tech_support, streaming_tv, streaming_movies
FROM subscribers
