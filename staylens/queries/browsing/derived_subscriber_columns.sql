SELECT customer_id, addon_count, lifetime_average, charge_drift, is_premium FROM {derived}
