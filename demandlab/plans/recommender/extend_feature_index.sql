-- Number users and games without gaps, and never renumber them.
WITH mentions(field, entity_id, event_time) AS (
    SELECT 'user', user_id, event_time FROM interactions
    UNION ALL SELECT 'game', game_id, event_time FROM interactions
)
SELECT field, entity_id, date_trunc('month', min(event_time))::DATE AS first_month,
    row_number() OVER (ORDER BY first_month, field, entity_id) - 1 AS feature_index
FROM mentions
WHERE entity_id IS NOT NULL
GROUP BY field, entity_id
