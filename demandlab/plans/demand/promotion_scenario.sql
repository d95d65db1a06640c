-- Ask what promoting every ordinary day would have gained and cost.
WITH complete AS (
    SELECT DISTINCT * FROM daily_sales
    WHERE COLUMNS(*) IS NOT NULL AND isfinite(price) AND isfinite(competitor_price)
      AND isfinite(marketing_spend) AND isfinite(avg_rating)
), variants AS (
    SELECT * REPLACE (least(greatest(marketing_spend, 0), 1) AS marketing_spend)
    FROM complete WHERE is_promo = 0
    UNION ALL
    SELECT * REPLACE (
        1 AS is_promo, least(greatest(marketing_spend + 0.3e0, 0), 1) AS marketing_spend)
    FROM complete WHERE complete.is_promo = 0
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
SELECT store_id, category, count(*) // 2 AS n_records,
    (sum(units) FILTER (is_promo = 0))::BIGINT AS plain_units,
    (sum(units) FILTER (is_promo = 1))::BIGINT AS promoted_units,
    sum(marketing_spend) FILTER (is_promo = 1) - sum(marketing_spend) FILTER (is_promo = 0)
        AS added_spend
FROM scored
GROUP BY store_id, category
