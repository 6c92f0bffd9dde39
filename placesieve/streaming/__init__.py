"""Structured Streaming jobs that update their outputs incrementally as dumps and payloads arrive.

Posts can arrive days late and IDs can reappear after months, and none may be dropped, so no job uses a watermark.
Long-lived state is kept in the state store or in tables, both under the job's own folder.
"""
