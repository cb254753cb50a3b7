"""DataFrame-to-DataFrame operators: ingestion, sliding windows and top-N,
keyed ordered scans, login and order detectors, and lateness."""
