"""Batch jobs that chain sources, operators and models and write their results to a lake."""
