"""Schemas, readers and writers for the loan table, its CSV exports and loan applications."""
