"""Readers for the wide price table and assessment files, and the stage store."""
