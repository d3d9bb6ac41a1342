"""Sync a film catalogue's search documents with its relational tables using Spark."""
