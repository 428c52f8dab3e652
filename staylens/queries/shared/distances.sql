-- The distances of the complete rows of `people` to the saved centres.
SELECT
    id,
    sqrt(sum(pow(value - centre_0, 2) ORDER BY feature)) AS distance_0,
    sqrt(sum(pow(value - centre_1, 2) ORDER BY feature)) AS distance_1,
    sqrt(sum(pow(value - centre_2, 2) ORDER BY feature)) AS distance_2,
    sqrt(sum(pow(value - centre_3, 2) ORDER BY feature)) AS distance_3,
    sqrt(sum(pow(value - centre_4, 2) ORDER BY feature)) AS distance_4,
    sqrt(sum(pow(value - centre_5, 2) ORDER BY feature)) AS distance_5,
    sqrt(sum(pow(value - centre_6, 2) ORDER BY feature)) AS distance_6,
    sqrt(sum(pow(value - centre_7, 2) ORDER BY feature)) AS distance_7
FROM {base_features}
GROUP BY id
