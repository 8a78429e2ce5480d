"""Column expressions: text cleaning, time buckets and sentiment bands."""
