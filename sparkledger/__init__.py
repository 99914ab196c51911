"""sparkledger: multi-currency analytics over many personal-finance ledgers at once, on Spark."""

from sparkledger.plans.ledger import DEFAULT_AS_OF, Ledger

__all__ = ["Ledger", "DEFAULT_AS_OF"]
