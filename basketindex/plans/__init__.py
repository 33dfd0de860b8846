"""Batch jobs that compose operators and write the results.

Every job is idempotent and can be interrupted and restarted at any point. Table writes are atomic,
leaving either the previous or the new version, and no input is counted twice.
"""
