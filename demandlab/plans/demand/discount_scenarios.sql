-- Replay past days at each discount level.
WITH complete AS (
    SELECT DISTINCT * FROM daily_sales
    WHERE COLUMNS(*) IS NOT NULL AND isfinite(price) AND isfinite(competitor_price)
      AND isfinite(marketing_spend) AND isfinite(avg_rating)
), variants AS (
    SELECT * REPLACE (unnest([0, 5, 10, 15, 20, 25])::BIGINT AS discount_pct) FROM complete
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
    FROM variants JOIN category_profiles USING (category)
)
SELECT category, month(sale_date)::INT AS month, discount_pct, count(*) AS n_records,
    sum(units)::BIGINT AS total_units, sum(units * e) AS revenue,
    count(*) FILTER (units = 0) AS n_zero
FROM scored
GROUP BY ALL
