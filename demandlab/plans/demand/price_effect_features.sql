-- Break out the price and stock terms of the demand formula for each record.
SELECT DISTINCT sale_id, category,
    if(isfinite(price), price, NULL) * (1 - discount_pct / 100) AS effective_price,
    round_even(effective_price * 100, 0) / 100 AS rounded_price,
    price_sensitivity * (effective_price / price_min) AS price_effect,
    0.1e0 * (if(isfinite(competitor_price), competitor_price, NULL) - effective_price) / price_min
        AS competitor_effect,
    CASE WHEN stock_level IS NOT NULL
        THEN CASE stock_level WHEN 'low' THEN 1.1e0 WHEN 'high' THEN 0.95e0 ELSE 1 END
    END AS stock_multiplier
FROM daily_sales JOIN category_profiles USING (category)
