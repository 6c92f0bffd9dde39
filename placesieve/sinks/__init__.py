"""Output tables. Writes overwrite whole partitions, so they are idempotent and retries never duplicate rows."""
