-- Give every series of a store and category a row for every day.
WITH records AS (
    SELECT DISTINCT *, sale_date::DATE AS sale_day FROM daily_sales
), calendar AS (
    SELECT store_id, category,
        (SELECT max(sale_day) FROM records) - unnest(range(1000))::INT AS sale_day
    FROM (SELECT DISTINCT store_id, category FROM records)
)
SELECT store_id, category, sale_day, count(sale_id) AS n_records,
    first(units_sold ORDER BY received_at DESC, sale_id DESC) AS units_sold
FROM calendar LEFT JOIN records USING (store_id, category, sale_day)
GROUP BY ALL
