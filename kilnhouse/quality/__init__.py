"""Data quality audits of the extracts, warehouse and mart, reporting data that loads would drop, merge or distort."""
