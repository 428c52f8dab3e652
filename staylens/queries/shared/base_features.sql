-- The saved base features of the complete rows of `people`, which has an `id` and the attributes.
SELECT id, model_inputs.*, (coalesce(given.value, 0) - mean) / deviation AS value
FROM (SELECT id FROM people WHERE COLUMNS(*) IS NOT NULL)
JOIN model_inputs ON true
LEFT JOIN (
    SELECT id, feature, value
    FROM (SELECT id, COLUMNS(* EXCLUDE (id, gender, internet_service, contract, payment_method))::DOUBLE FROM people)
    UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (id))))
    UNION ALL
    SELECT id, category || '_' || level, 1
    FROM people UNPIVOT (level FOR category IN (gender, internet_service, contract, payment_method))
) given USING (id, feature)
