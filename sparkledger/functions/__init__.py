"""Scalar column helpers and the as-of lookup."""
