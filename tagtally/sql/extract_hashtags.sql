-- Every hashtag occurrence, upper-cased; a tag after a non-space whitespace keeps its '#'.
SELECT file, line_no, CAST(pos AS INTEGER) AS pos, hashtag FROM (@OCCURRENCES@)
