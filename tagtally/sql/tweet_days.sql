-- UTC day of every tweet with a valid epoch.
SELECT file, line_no, epoch_ms, day, strftime(day, '%d/%m/%Y') AS day_label FROM (@VALID@)
