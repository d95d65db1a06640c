-- Maintain each category's daily sales totals from the live feed.
WITH latest AS (
    SELECT *, sale_date::DATE AS sale_day FROM daily_sales
    QUALIFY row_number() OVER (
        PARTITION BY store_id, category, sale_day ORDER BY received_at DESC, sale_id DESC) = 1
)
SELECT category, sale_day, count(*) AS n_stores, count(units_sold) AS n_reported,
    count(*) FILTER (is_promo = 1) AS n_promo, coalesce(sum(units_sold), 0)::BIGINT AS units
FROM latest
GROUP BY category, sale_day
