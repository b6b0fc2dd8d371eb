"""Column expressions: text fields, lengths, hashtags and days."""
