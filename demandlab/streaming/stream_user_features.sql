-- Feed the user feature group from a stream of records.
SELECT user_id, record_id, event_time, segment, market,
    if(isfinite(balance), balance, NULL) AS balance, count(*) OVER own AS n_versions
FROM (SELECT DISTINCT * FROM user_features WHERE user_id IS NOT NULL AND event_time IS NOT NULL)
WINDOW own AS (PARTITION BY user_id)
QUALIFY row_number() OVER (own ORDER BY event_time DESC, record_id DESC) = 1
