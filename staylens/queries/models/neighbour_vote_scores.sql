SELECT
    customer_id,
    churn,
    avg(neighbour_churn::INT) AS uniform_probability,
    coalesce(
        avg(neighbour_churn::INT) FILTER (distance = 0),
        sum(neighbour_churn::INT / nullif(distance, 0)) / sum(1 / nullif(distance, 0))
    ) AS distance_probability
FROM {holdout_neighbours}
WHERE rank_no <= 60
GROUP BY ALL
