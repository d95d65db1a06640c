-- Bring the feature groups of users, games and plays up to date in one step.
WITH records(feature_group, entity_id, record_id, event_time) AS (
    SELECT 'user', user_id, record_id, event_time FROM user_features
    UNION SELECT 'game', game_id, record_id, event_time FROM game_features
    UNION SELECT 'interaction', interaction_id, interaction_id, event_time FROM interactions
    WHERE user_id IS NOT NULL AND game_id IS NOT NULL
)
SELECT *, count(*) OVER entity AS n_versions
FROM records
WHERE entity_id IS NOT NULL AND event_time IS NOT NULL
WINDOW entity AS (PARTITION BY feature_group, entity_id)
QUALIFY row_number() OVER (entity ORDER BY event_time DESC, record_id DESC) = 1
