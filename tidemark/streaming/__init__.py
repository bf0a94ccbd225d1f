"""Structured Streaming jobs: bar deliveries kept clean as they arrive, and outlier alerts."""
