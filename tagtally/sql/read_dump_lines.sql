-- Every dump line, unchanged.
SELECT value FROM tweet_lines
