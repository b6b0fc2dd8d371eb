-- Valid tweets with their UTC day.
SELECT file, line_no, epoch_ms, tweet_id, text, device, day FROM (@VALID@)
