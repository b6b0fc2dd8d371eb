-- One row per feed tweet id, from its earliest arrival.
SELECT tweet_id, epoch_ms, text, device, arrived_at, day FROM (@FIRST_ARRIVALS@)
