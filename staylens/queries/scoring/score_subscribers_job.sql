WITH people AS {subscriber_people}
SELECT id AS customer_id, churn_result, churn_probability FROM {predictions}
