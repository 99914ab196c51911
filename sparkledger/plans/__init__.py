"""The Ledger, path-level report functions, and jobs that store their results."""
