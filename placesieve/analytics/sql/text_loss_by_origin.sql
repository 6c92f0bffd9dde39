WITH fates AS (
    SELECT
        user_location.country_code AS author_country, geo_source,
        CASE
            WHEN count(fetched_at) = 0 THEN 'no_payload'
            WHEN count(full_text) = 0 THEN 'null_text'
            WHEN bool_or(cleaned <> '') THEN 'in_corpus'
            ELSE 'cleaned_empty'
        END AS fate
    FROM {{merged_rows}}
    GROUP BY seq, author_country, geo_source
)
SELECT
    author_country, geo_source,
    count(*) AS post_count,
    count(*) FILTER (fate = 'no_payload') AS no_payload,
    count(*) FILTER (fate = 'null_text') AS null_text,
    count(*) FILTER (fate = 'cleaned_empty') AS cleaned_empty,
    count(*) FILTER (fate = 'in_corpus') AS in_corpus,
    (post_count - in_corpus) / post_count AS loss_rate
FROM fates
GROUP BY author_country, geo_source
