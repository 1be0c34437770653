"""Input schemas, readers and writers, and incrementally updated tables."""
