-- Measure the simplest forecast, a category's training mean, on held-out rows.
WITH complete AS (
    SELECT DISTINCT * FROM daily_sales
    WHERE COLUMNS(*) IS NOT NULL AND isfinite(price) AND isfinite(competitor_price)
      AND isfinite(marketing_spend) AND isfinite(avg_rating)
), split AS (
    SELECT category, units_sold,
        row_number() OVER (PARTITION BY category ORDER BY md5('42|split|' || sale_id), sale_id)
            <= ceil(0.25 * count(*) OVER (PARTITION BY category)) AS held_out
    FROM complete
), forecast AS (
    SELECT *, avg(units_sold) FILTER (NOT held_out) OVER (PARTITION BY category) AS train_mean
    FROM split
)
SELECT category, count(*) FILTER (NOT held_out) AS n_train, count(*) FILTER (held_out) AS n_valid,
    train_mean,
    sqrt(avg((units_sold - train_mean) ^ 2) FILTER (held_out)) AS rmse,
    avg(abs(units_sold - train_mean)) FILTER (held_out) AS mae
FROM forecast
GROUP BY category, train_mean
