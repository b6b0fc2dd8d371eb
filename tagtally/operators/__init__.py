"""DataFrame-to-DataFrame analytics over parsed tweets and count lines."""
