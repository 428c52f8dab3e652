SELECT
    *,
    coalesce(list_sum([
        online_security, online_backup, device_protection, tech_support, streaming_tv, streaming_movies
    ]::INT[]), 0)::INT AS addon_count,
    total_charges / nullif(tenure, 0) AS lifetime_average,
    monthly_charges - lifetime_average AS charge_drift,
    coalesce(monthly_charges > 40 AND tenure > 40, false) AS is_premium
FROM subscribers
