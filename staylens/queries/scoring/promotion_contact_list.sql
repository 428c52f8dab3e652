WITH people AS {subscriber_people}
SELECT
    customer_id,
    row_number() OVER (ORDER BY round(churn_probability, 9) DESC, customer_id) AS risk_rank,
    churn_probability,
    contract,
    monthly_charges
FROM subscribers JOIN {predictions} ON id = customer_id
WHERE churn IS NOT true AND churn_probability IS NOT NULL
QUALIFY risk_rank <= (count(*) OVER () + 4) // 5
