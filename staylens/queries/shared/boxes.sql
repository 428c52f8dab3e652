SELECT box, count(*) AS customers, q1, median, q3,
    min(v) FILTER (side IS NULL) AS whisker_low, max(v) FILTER (side IS NULL) AS whisker_high, count(side) AS outliers
FROM {fenced}
GROUP BY ALL
