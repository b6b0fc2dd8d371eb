-- Tweets with a strict integer epoch in years 1 to 9999.
SELECT file, line_no, epoch_ms, tweet_id, text, device FROM (@VALID@)
