SELECT *
FROM {{batch_summary}}
