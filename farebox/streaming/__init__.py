"""Structured Streaming ingestion of arriving hourly pages and weekly turnstile files."""
