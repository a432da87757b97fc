SELECT holiday_date, holiday, count(sale_date) AS n_rows
FROM us_holidays LEFT JOIN sales_facts_raw ON sale_date = holiday_date
GROUP BY ALL
