SELECT * FROM {{curate_corpus}}
