-- Turn the raw feed into a clean table of store days.
WITH valid AS (
    SELECT DISTINCT *, sale_date::DATE AS sale_day FROM daily_sales
    WHERE category IN (SELECT category FROM category_profiles)
      AND isfinite(price) AND price > 0 AND isfinite(competitor_price) AND competitor_price > 0
      AND discount_pct BETWEEN 0 AND 100 AND is_weekend IN (0, 1) AND is_promo IN (0, 1)
      AND isfinite(marketing_spend) AND marketing_spend BETWEEN 0 AND 1 AND isfinite(avg_rating)
      AND stock_level IN ('low', 'medium', 'high') AND coalesce(units_sold, 0) >= 0
)
SELECT store_id, category, sale_day, sale_id, price, units_sold, count(*) OVER one_day AS n_versions
FROM valid
WINDOW one_day AS (PARTITION BY store_id, category, sale_day)
QUALIFY row_number() OVER (one_day ORDER BY received_at DESC, sale_id DESC) = 1
