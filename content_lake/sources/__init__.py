"""Readers and writers: landed API pages, bronze, silver, gold and the warehouse."""
