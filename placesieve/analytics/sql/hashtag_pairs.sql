WITH uses AS (
    SELECT *, count(*) OVER (PARTITION BY tag) AS total
    FROM (SELECT id, unnest({{text_hashtags}}) AS tag FROM {{latest_payloads}})
)
SELECT
    a.tag AS tag_a, b.tag AS tag_b, count(*) AS pair_posts, a.total AS posts_a, b.total AS posts_b,
    pair_posts / (posts_a + posts_b - pair_posts) AS jaccard
FROM uses AS a
JOIN uses AS b ON a.id = b.id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.total, b.total
HAVING count(*) >= 2
