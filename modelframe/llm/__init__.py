"""Training corpus preparation: extraction, filtering, deduplication, counting and mixing.

All operators follow these conventions:

- Each input row is a separate document. A repeated row counts as a duplicate, and null or
  duplicate ids pass through like any other id.
- Null text is treated as an empty string, and text is never truncated, regardless of length.
- An input column with the same name as an output column is overwritten. Other columns pass through.
- Empty input produces an empty result with the same output schema.
- Results are independent of partitioning and cluster size.
"""
