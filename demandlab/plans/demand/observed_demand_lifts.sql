-- Compare mean sales at each month, flag, discount and stock level with the category's mean.
WITH reported AS (
    SELECT *, avg(units_sold) OVER (PARTITION BY category) AS category_mean
    FROM (SELECT DISTINCT * FROM daily_sales WHERE units_sold IS NOT NULL)
), levels AS (
    SELECT category, category_mean, units_sold,
        unnest(['month', 'is_promo', 'is_weekend', 'discount_pct', 'stock_level']) AS driver,
        unnest([month(sale_date)::TEXT, is_promo::TEXT, is_weekend::TEXT, discount_pct::TEXT,
                stock_level]) AS level
    FROM reported
)
SELECT category, driver, level, count(*) AS n, avg(units_sold) AS mean_units,
    mean_units / nullif(any_value(category_mean), 0) AS lift
FROM levels
WHERE level IS NOT NULL
GROUP BY category, driver, level
