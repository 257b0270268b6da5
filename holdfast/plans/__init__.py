"""Batch jobs that compose operators and publish the results to a warehouse."""
