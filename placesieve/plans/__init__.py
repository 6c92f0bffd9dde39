"""Idempotent multi-step jobs that read inputs and write outputs."""
