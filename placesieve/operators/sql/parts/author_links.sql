SELECT source, target
FROM (SELECT user_id AS source, unnest([retweeted_user_id, in_reply_to_user_id]) AS target FROM {{latest_payloads}})
WHERE source <> target
