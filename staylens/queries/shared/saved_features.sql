-- All saved features of the complete rows of `people`.
WITH distances AS {distances}
SELECT id, feature, value FROM {base_features}
UNION ALL
SELECT id, feature, value FROM distances UNPIVOT (value FOR feature IN (COLUMNS('distance_.')))
UNION ALL
SELECT id, 'addon_count', list_sum([
    online_security, online_backup, device_protection, tech_support, streaming_tv, streaming_movies
]::DOUBLE[])
FROM people SEMI JOIN distances USING (id)
