"""The star schema as DataFrame transformations: dimensions, fact table, incremental updates and reports."""
