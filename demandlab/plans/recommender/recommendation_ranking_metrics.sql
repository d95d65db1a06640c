-- Check the lists as of a cutoff against what users discovered and liked afterwards.
WITH pairs AS (
    SELECT u.user_id, g.game_id,
        (SELECT coalesce(max(weight), 0) FROM fm_weights WHERE term = 'bias')
        + u.weight + g.weight + list_dot_product(u.factors, g.factors) AS score
    FROM fm_weights u, fm_weights g
    WHERE u.term = 'user' AND u.user_id IS NOT NULL AND g.term = 'game' AND g.game_id IS NOT NULL
), seen AS (
    FROM interactions WHERE event_time < TIMESTAMP '2025-10-01'
), lists AS (
    SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, game_id))::INT AS rank
    FROM pairs ANTI JOIN seen USING (user_id, game_id)
    QUALIFY rank <= 10
), relevant AS (
    SELECT DISTINCT user_id, game_id FROM interactions ANTI JOIN seen USING (user_id, game_id)
    WHERE game_id IS NOT NULL AND isfinite(rating) AND rating >= 4
      AND user_id IN (SELECT user_id FROM fm_weights WHERE term = 'user')
), counts AS (
    SELECT user_id, count(*) AS n_relevant, count(rank) AS n_hits,
        coalesce(sum(1 / log2(rank + 1)), 0) AS gain
    FROM relevant LEFT JOIN lists USING (user_id, game_id)
    GROUP BY user_id
)
SELECT user_id, n_relevant, n_hits, n_hits / 10 AS precision_at_10,
    n_hits / n_relevant AS recall_at_10,
    gain / list_sum([1 / log2(r + 2) FOR r IN range(least(10, n_relevant))]) AS ndcg_at_10
FROM counts
