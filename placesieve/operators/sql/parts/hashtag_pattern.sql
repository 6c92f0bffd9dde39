'#[\p{L}\p{M}\p{N}_]+'
