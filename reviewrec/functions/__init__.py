"""Column expressions: seeded per-row draws, score arithmetic and message codecs."""
