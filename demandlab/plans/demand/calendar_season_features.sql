-- Turn each record's date into the calendar inputs of the demand formula.
SELECT DISTINCT sale_id, (isodow(sale_date) - 1)::INT AS day_of_week,
    (day_of_week >= 5)::BIGINT AS calendar_weekend, month(sale_date)::INT AS month,
    CASE WHEN month IN (11, 12) THEN 1.3e0 WHEN month IN (8, 9) THEN 1.15e0 ELSE 1 END
        AS seasonality,
    if(seasonality > 1, 0.4e0, 0.15e0) AS promo_propensity
FROM daily_sales
