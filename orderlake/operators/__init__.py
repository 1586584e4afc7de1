"""DataFrame operators: cleansing, enrichment, windows, metrics and reports."""
