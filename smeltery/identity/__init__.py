"""Entity resolution: link customer ids of the same party, which deduplication by id misses."""
