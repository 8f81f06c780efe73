"""Sources and sinks: raw table scans, typed loads with an ingestion log, stored namespaces and CSV export."""
