-- The complete subscribers with their distances to the saved centres and the nearest one.
WITH people AS {subscriber_people}
SELECT * EXCLUDE (id), (list_position([*COLUMNS('distance_.')], least(*COLUMNS('distance_.'))) - 1)::INT AS segment
FROM subscribers JOIN {distances} ON id = customer_id
