WITH ids AS (
    SELECT file_name, asked, answers, tweet_id IN (SELECT id FROM payloads) AS fetched
    FROM (SELECT file_name, tweet_id, true AS asked FROM {{matching_posts}})
    FULL JOIN (SELECT file_name, id AS tweet_id, count(*) AS answers FROM payloads GROUP BY ALL)
        USING (file_name, tweet_id)
)
SELECT
    file_name,
    count(asked) AS requested,
    count(answers) FILTER (asked) AS returned,
    requested - returned AS missing,
    count(*) FILTER (answers IS NULL AND fetched) AS found_elsewhere,
    count(answers) - returned AS unrequested,
    coalesce(sum(answers - 1), 0)::BIGINT AS extra_rows,
    (requested > 0 AND returned = 0)::INT AS fetch_failed
FROM (SELECT file_name FROM posts UNION SELECT file_name FROM payloads)
LEFT JOIN ids USING (file_name)
GROUP BY file_name
