SELECT * FROM {{flagged_rows}} QUALIFY seq = min(seq) OVER (PARTITION BY tweet_id)
