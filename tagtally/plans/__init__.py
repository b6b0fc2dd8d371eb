"""Path-to-path batch jobs and the text sinks they write."""
