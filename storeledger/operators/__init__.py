"""Table operators Spark has no single built-in for.

Keep-first deduplication, global dense rank, seeded exact samples,
point-in-range campaign attribution, line pricing and data checks.
"""
