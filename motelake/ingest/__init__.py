"""Frame ingestion: parsing, validation, quarantine and deduplication."""
