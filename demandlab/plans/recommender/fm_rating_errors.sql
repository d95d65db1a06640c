-- Grade the model in service against the ratings that users gave.
WITH scored AS (
    SELECT i.*, list_count([u.term, g.term, d.term])::INT AS n_terms,
        (SELECT coalesce(max(weight), 0) FROM fm_weights WHERE term = 'bias')
        + list_sum([0, u.weight, g.weight, d.weight, list_dot_product(u.factors, g.factors),
            list_dot_product(u.factors, d.factors), list_dot_product(g.factors, d.factors)
        ]) AS score
    FROM (SELECT DISTINCT * FROM interactions) i
    LEFT JOIN (FROM fm_weights WHERE term = 'user') u ON u.user_id = i.user_id
    LEFT JOIN (FROM fm_weights WHERE term = 'game') g ON g.game_id = i.game_id
    LEFT JOIN (FROM fm_weights WHERE term = 'device') d ON d.device = i.device
), users AS (
    FROM user_features WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC, record_id DESC) = 1
), rated AS (
    SELECT coalesce(segment, '') AS name, score, rating
    FROM scored LEFT JOIN users USING (user_id) WHERE isfinite(rating)
)
SELECT if(grouping(name) = 1, 'all', 'segment') AS scope, coalesce(name, '') AS segment,
    count(*) AS n, avg((score - rating) ^ 2) AS mse, sqrt(mse) AS rmse,
    avg(abs(score - rating)) AS mae,
    CASE WHEN min(rating) < max(rating) THEN 1 - mse / var_pop(rating) END AS r2
FROM rated
GROUP BY ROLLUP (name)
