-- Tell for each game whether plays that were liked also scored higher.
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
), ranked AS (
    SELECT game_id, rating >= 4 AS liked,
        rank() OVER (PARTITION BY game_id ORDER BY score)
        + (count(*) OVER (PARTITION BY game_id, score) - 1) / 2 AS mid_rank
    FROM scored WHERE game_id IS NOT NULL AND isfinite(rating)
)
SELECT game_id, count(*) FILTER (liked) AS n_liked, count(*) FILTER (NOT liked) AS n_other,
    (sum(mid_rank) FILTER (liked) - n_liked * (n_liked + 1) / 2) / nullif(n_liked * n_other, 0)
        AS auc
FROM ranked
GROUP BY game_id
