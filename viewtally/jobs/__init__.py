"""Idempotent batch jobs that repair and maintain the stored outputs."""
