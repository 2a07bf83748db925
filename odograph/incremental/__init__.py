"""Incremental jobs that update stored tables batch by batch and are safe to retry after failure."""
