-- Every training subscriber, ranked by distance from each holdout subscriber.
WITH vectors AS MATERIALIZED {saved_vectors}
SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY distance, neighbour_id)::INT AS rank_no
FROM (
    SELECT
        own.customer_id,
        own.churn,
        other.customer_id AS neighbour_id,
        other.churn AS neighbour_churn,
        round(list_distance(own.features, other.features), 6) AS distance
    FROM vectors own JOIN vectors other ON own.is_holdout AND NOT other.is_holdout
)
