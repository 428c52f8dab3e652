"""Row-level expressions."""
