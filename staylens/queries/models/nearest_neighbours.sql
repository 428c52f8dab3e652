SELECT customer_id, rank_no, neighbour_id, neighbour_churn, distance FROM {holdout_neighbours} WHERE rank_no <= 10
