"""Live accounting with Structured Streaming.

Raw audit files are ingested by one stream into the curated log (keyed merge,
so redeliveries are dropped without keeping every key in streaming state).
The live summaries are separate streams that read the curated log's new
files, each with its own checkpoint.
"""
