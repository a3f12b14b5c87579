"""Marts, quality checks, reconciliation, the hourly job and runnable jobs."""
