"""Sources and sinks: datasets, broker messages, catalog tables, JSON exports."""
