-- Predict the rating of every play with the model in service.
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
)
SELECT interaction_id, n_terms, score FROM scored
