WITH names AS (
    SELECT l.country_code, unnest(['state', 'county', 'city']) AS level, unnest([l.state, l.county, l.city]) AS name
    FROM (SELECT unnest(tweet_locations) AS l FROM {{distinct_posts}})
),
spellings AS (SELECT *, count(*) AS mentions FROM names WHERE country_code IS NOT NULL GROUP BY ALL)
SELECT *, first(name) OVER alike AS usual_name, first(mentions) OVER alike AS usual_mentions
FROM spellings
WINDOW alike AS (
    PARTITION BY
        country_code, level, trim(lower(regexp_replace(name, '[' || {{whitespace_class}} || ']+', ' ', 'g')), ' ')
    ORDER BY mentions DESC, name
)
QUALIFY name <> usual_name
