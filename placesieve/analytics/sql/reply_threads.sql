-- Walks down from the starts of conversations, and so never reaches a post in or below a cycle.
WITH RECURSIVE replies AS (SELECT id, in_reply_to_status_id AS parent FROM {{latest_payloads}}),
walk AS (
    SELECT
        id,
        coalesce(parent, id) AS root_id,
        (parent IS NOT NULL)::INT AS depth,
        (parent IS NULL)::INT AS root_fetched
    FROM replies
    WHERE parent IS NULL OR parent NOT IN (SELECT id FROM replies)
    UNION ALL
    SELECT r.id, w.root_id, w.depth + 1, w.root_fetched FROM replies AS r JOIN walk AS w ON r.parent = w.id
)
SELECT id, root_id, depth, root_fetched, thread_posts
FROM replies
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY root_id) AS thread_posts FROM walk) USING (id)
