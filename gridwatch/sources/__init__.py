"""Readers for the warehouse extract, files, workbooks and the change feed."""
