"""Structured Streaming: feed ingest, running counts, alerts, dump-file ingest."""
