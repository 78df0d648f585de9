"""Readers and writers: declared-schema tables, TSV stages, totals and exports."""
