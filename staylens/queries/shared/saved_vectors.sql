-- The labelled subscribers with their saved features as one list.
WITH people AS {subscriber_people}
SELECT customer_id, churn, is_holdout, list(value ORDER BY feature) AS features
FROM {labelled} JOIN {saved_features} ON id = customer_id
GROUP BY ALL
