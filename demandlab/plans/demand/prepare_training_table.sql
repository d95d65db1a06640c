-- Build the numeric table on which demand models are trained and validated.
WITH complete AS (
    SELECT DISTINCT * FROM daily_sales
    WHERE COLUMNS(*) IS NOT NULL AND isfinite(price) AND isfinite(competitor_price)
      AND isfinite(marketing_spend) AND isfinite(avg_rating)
)
SELECT sale_id, category, price, competitor_price, discount_pct, is_weekend, is_promo,
    marketing_spend, avg_rating,
    dense_rank() OVER (PARTITION BY category ORDER BY stock_level) - 1 AS stock_code,
    units_sold AS label,
    if(row_number() OVER (PARTITION BY category ORDER BY md5('42|split|' || sale_id), sale_id)
        <= ceil(0.25 * count(*) OVER (PARTITION BY category)), 'valid', 'train') AS split
FROM complete
