"""Batch jobs. Each reads its inputs from the given paths and publishes its outputs atomically."""
