WITH ties AS (
    SELECT
        file_name,
        CASE
            WHEN is_tweet_locations_inc_india = 1 THEN 1
            WHEN list_contains([translate(trim(code, ' '), 'IN', 'in') FOR code IN codes], 'in') THEN 2
            WHEN 'in' IN (geo.country_code, place.country_code) THEN 3
            WHEN is_user_india_based = 1 THEN 4
        END AS tie
    FROM {{kept_posts}}
)
SELECT
    file_name,
    count(*) FILTER (tie = 1) AS selected,
    count(*) FILTER (tie = 2) AS sloppy_mention,
    count(*) FILTER (tie = 3) AS sent_from_country,
    count(*) FILTER (tie = 4) AS local_author,
    count(tie) AS tied_posts,
    selected / nullif(tied_posts, 0) AS selected_share
FROM ties
GROUP BY file_name
