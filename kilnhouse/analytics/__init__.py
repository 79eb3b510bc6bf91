"""Analytical reports on the stored star schema, in addition to the customer mart."""
