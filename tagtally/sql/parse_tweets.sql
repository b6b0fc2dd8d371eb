-- Four-field tweets of the dump.
SELECT file, line_no, epoch_raw, tweet_id, text, device FROM (@TWEETS@)
