"""Ledger audits, customer features and credit-default scoring on Apache Spark."""
