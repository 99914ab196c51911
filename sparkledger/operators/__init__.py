"""Ledger operators: normalization, rates, balances, spending, investments, quality, lookups."""
