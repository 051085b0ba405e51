"""DataFrame operators: cleaning, ordered scans, alert rules, windows, keyed state."""
