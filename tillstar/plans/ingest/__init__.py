"""CSV order ingestion: generating, landing, exporting and inspecting files."""
