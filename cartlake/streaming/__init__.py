"""Order-event stream: parsing, the ingest job and running aggregates."""
