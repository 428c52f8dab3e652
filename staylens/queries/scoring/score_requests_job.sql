SELECT * FROM {answers}
