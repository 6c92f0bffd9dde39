SELECT feed, seq, file_name, reason, raw_line FROM {{judged_lines}} WHERE reason IS NOT NULL
