-- One row per lookup key, the later line winning.
SELECT lookup, key, country FROM (@LOOKUPS@)
