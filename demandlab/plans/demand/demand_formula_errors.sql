-- Grade the demand formula against what stores reported.
WITH complete AS (
    SELECT DISTINCT * FROM daily_sales
    WHERE COLUMNS(*) IS NOT NULL AND isfinite(price) AND isfinite(competitor_price)
      AND isfinite(marketing_spend) AND isfinite(avg_rating)
), scored AS (
    SELECT *, price * (1 - discount_pct / 100) AS e,
        floor(greatest(0,
            (base_demand + base_demand * (price_sensitivity * (e / price_min))
                + base_demand * (0.1e0 * (competitor_price - e) / price_min)
                + is_weekend * weekend_boost + is_promo * promo_boost
                + marketing_spend * 100 + (avg_rating - 4) * 50)
            * CASE WHEN month(sale_date) IN (11, 12) THEN 1.3e0
                   WHEN month(sale_date) IN (8, 9) THEN 1.15e0 ELSE 1 END
            * CASE stock_level WHEN 'low' THEN 1.1e0 WHEN 'high' THEN 0.95e0 ELSE 1 END
        )) AS units
    FROM complete JOIN category_profiles USING (category)
)
SELECT category, date_trunc('month', sale_date)::DATE AS month_start, count(*) AS n,
    avg((units - units_sold) ^ 2) AS mse, sqrt(mse) AS rmse,
    avg(abs(units - units_sold)) AS mae,
    CASE WHEN min(units_sold) < max(units_sold) THEN 1 - mse / var_pop(units_sold) END AS r2
FROM scored
GROUP BY category, month_start
