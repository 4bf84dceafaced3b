"""Data quality: pre-load validation and cleaning of extracts, and post-load star schema audits."""
