WITH calls AS (
    SELECT principal_id, event_name, event_ts, event_ts < TIMESTAMP '2025-02-22' AS trains
    FROM {{records}}
    WHERE principal_id IS NOT NULL AND event_name IS NOT NULL AND event_ts IS NOT NULL
), counted AS (
    SELECT *, count(*) FILTER (trains) OVER (PARTITION BY principal_id, event_name) AS own,
           count(*) FILTER (trains) OVER (PARTITION BY principal_id) AS of_caller,
           (count(*) FILTER (trains) OVER (PARTITION BY event_name) + 1)
           / (SELECT count(*) + count(DISTINCT event_name) + 1 FROM calls WHERE trains) AS overall
    FROM calls
), scored AS (
    SELECT *, -ln((own + 10 * overall) / (of_caller + 10)) AS surprise FROM counted WHERE NOT trains
)
SELECT principal_id, event_ts::DATE AS event_date, count(*) AS call_count,
       count(*) FILTER (own = 0) AS unseen_calls, avg(surprise) AS mean_surprise, max(surprise) AS max_surprise
FROM scored
GROUP BY principal_id, event_date
