"""Skew-tolerant ``DataFrame`` operators that stay parallel when one series or bar key dominates."""
