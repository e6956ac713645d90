"""Readers and writers: raw extracts, CSV, workbooks, JSON audit records, stage tables."""
