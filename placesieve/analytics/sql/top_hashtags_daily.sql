WITH counts AS (
    SELECT file_name, hashtag, count(DISTINCT tweet_id) AS post_count, count(DISTINCT user_id) AS authors
    FROM (SELECT file_name, tweet_id, user_id, unnest({{text_hashtags}}) AS hashtag FROM {{merged_rows}})
    GROUP BY ALL
)
SELECT
    file_name,
    row_number() OVER (PARTITION BY file_name ORDER BY post_count DESC, hashtag)::INT AS tag_rank,
    hashtag, post_count, authors
FROM counts
QUALIFY tag_rank <= 10
