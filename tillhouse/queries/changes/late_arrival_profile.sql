WITH events AS (
    SELECT DISTINCT 'order_changes' AS feed, change_id AS id,
           epoch_us(changed_at) AS happened, epoch_us(arrived_at) AS arrived FROM order_changes
    UNION
    SELECT 'exposures', log_id, epoch_us(exposed_at), epoch_us(logged_at) FROM exposures
),
lags AS (
    SELECT feed, max(happened) OVER (PARTITION BY feed ORDER BY arrived
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - happened AS lag
    FROM events
)
SELECT feed, allowed_seconds, count(*) AS events,
    count(*) FILTER (lag / 1e6 > allowed_seconds) AS late_events, late_events / count(*) AS late_share
FROM (SELECT *, unnest([60, 3600, 86400, 604800]) AS allowed_seconds FROM lags)
GROUP BY feed, allowed_seconds
