SELECT
    customer_id,
    is_holdout,
    (tenure - avg(tenure) FILTER (NOT is_holdout) OVER ())
        / coalesce(nullif(stddev_pop(tenure) FILTER (NOT is_holdout) OVER (), 0), 1) AS tenure_scaled,
    (monthly_charges - avg(monthly_charges) FILTER (NOT is_holdout) OVER ())
        / coalesce(nullif(stddev_pop(monthly_charges) FILTER (NOT is_holdout) OVER (), 0), 1) AS monthly_charges_scaled,
    (total_charges - avg(total_charges) FILTER (NOT is_holdout) OVER ())
        / coalesce(nullif(stddev_pop(total_charges) FILTER (NOT is_holdout) OVER (), 0), 1) AS total_charges_scaled
FROM {labelled}
