SELECT * FROM forecasts
