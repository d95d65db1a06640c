-- Correlate every feature with units sold, category by category.
WITH complete AS (
    SELECT DISTINCT * FROM daily_sales
    WHERE COLUMNS(*) IS NOT NULL AND isfinite(price) AND isfinite(competitor_price)
      AND isfinite(marketing_spend) AND isfinite(avg_rating)
), encoded AS (
    SELECT * REPLACE (
        dense_rank() OVER (PARTITION BY category ORDER BY stock_level) - 1 AS stock_level)
    FROM complete
), features AS (
    UNPIVOT encoded
    ON price, competitor_price, discount_pct, is_weekend, is_promo, marketing_spend, avg_rating,
        stock_level
    INTO NAME feature VALUE x
)
SELECT category, feature, count(*) AS n, avg(x) AS mean,
    if(min(x) < max(x), stddev_pop(x), 0) AS stddev,
    CASE WHEN min(x) < max(x) AND min(units_sold) < max(units_sold) THEN corr(x, units_sold) END
        AS correlation
FROM features
GROUP BY category, feature
