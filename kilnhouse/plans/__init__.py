"""Batch jobs that load the warehouse and refresh the customer report mart."""
