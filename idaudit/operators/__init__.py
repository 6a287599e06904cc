"""DataFrame-to-DataFrame building blocks: numbering, duplicates, overlaps, reshaping, skew-safe joins."""
