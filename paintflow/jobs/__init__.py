"""Batch jobs that refresh a store's tables and log each run."""
