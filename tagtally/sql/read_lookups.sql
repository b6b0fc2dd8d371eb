-- Both lookups parsed naively.
SELECT lookup, line_no, key, country FROM (@LOOKUP_ROWS@)
