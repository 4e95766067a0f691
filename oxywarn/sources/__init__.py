"""Readers and writers: input tables, raw case files, reports and updatable tables."""
