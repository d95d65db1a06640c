-- Apply the demand formula to each record.
WITH scored AS (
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
    FROM (SELECT DISTINCT * FROM daily_sales) JOIN category_profiles USING (category)
)
SELECT sale_id, category,
    CASE WHEN isfinite(price) AND isfinite(competitor_price) AND isfinite(marketing_spend)
        AND isfinite(avg_rating) AND discount_pct + is_weekend + is_promo IS NOT NULL
        AND stock_level IS NOT NULL THEN units::BIGINT END AS expected_units,
    units_sold - expected_units AS residual
FROM scored
