SELECT * FROM quantiles
