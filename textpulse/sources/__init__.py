"""Readers and writers for the tables, files and feeds shared between jobs."""
