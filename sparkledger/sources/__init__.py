"""Readers of raw ledger tables and provider payloads, and writers of reports and rate series."""
