"""Readers for drop folders, CSV files, workbooks, the data dictionary and staged tables."""
