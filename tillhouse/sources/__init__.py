"""Readers and writers for input tables, incoming CSV files, JSON reports and warehouse tables."""
