SELECT * FROM covariate_rows WHERE year(sale_date) BETWEEN 2020 AND 2024
