"""Readers and writers for input tables, raw CSV and JSON feeds, incremental tables and per-user folders."""
