"""Batch jobs that write data. Each leaves its input unchanged and publishes output atomically."""
