WITH tagged AS (
    SELECT *, if(geo.country_code <> '' AND geo.state <> '', geo, place) AS here FROM {{distinct_posts}}
),
steps AS (
    SELECT *, lag(here) OVER (PARTITION BY user_id ORDER BY created_at, tweet_id) AS earlier
    FROM tagged
    WHERE here.country_code <> '' AND here.state <> '' AND user_id IS NOT NULL AND created_at IS NOT NULL
)
SELECT
    date_trunc('week', created_at)::DATE AS week_start,
    earlier.country_code AS from_country, earlier.state AS from_state,
    here.country_code AS to_country, here.state AS to_state,
    count(*) AS moves,
    count(DISTINCT user_id) AS authors
FROM steps
WHERE earlier.country_code <> here.country_code OR earlier.state <> here.state
GROUP BY ALL
