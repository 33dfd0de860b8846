"""Structured Streaming jobs that update tables incrementally.

Each job takes a streaming DataFrame and an output path, and returns a configured writer. The
caller sets the trigger and starts the query. The checkpoint is stored under the output path to keep
the two in sync, so a restart neither loses nor duplicates data. Unless a job states otherwise, read
its output with :func:`basketindex.sources.tables.read_stored`.

No watermarks are used, because a purchase that arrives years late can still replace a card's basket.
"""
