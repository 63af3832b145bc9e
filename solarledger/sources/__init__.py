"""Readers and writers: meter and price CSV files, price pages, and stored tables."""
