"""Batch jobs that chain operators and publish the resulting tables to a store."""
