"""Readers and writers of record lines and reports, generators and restart-safe tables."""
