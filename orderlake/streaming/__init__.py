"""Checkpointed Structured Streaming jobs linking topic, bronze, silver, gold and archive."""
