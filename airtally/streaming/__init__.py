"""Structured Streaming jobs: the running-count producer, its topic consumers, the
document indexer, and the stateful and watermarked variants. Every query has its own
checkpoint folder; bounded runs use the ``availableNow`` trigger, which honours the
per-trigger file and offset limits."""
