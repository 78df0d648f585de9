"""Whole jobs (which write their stages) and query functions over a folder of tables."""
