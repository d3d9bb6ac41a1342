"""Output sinks: keyed tables, bulk files and a search engine."""
