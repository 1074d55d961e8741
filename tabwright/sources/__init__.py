"""Readers and writers for tables, incoming files, databases, rule files and reports."""
