"""Idempotent batch jobs that write data: publishing, loading, quarantine and incremental merges."""
