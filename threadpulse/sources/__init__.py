"""Readers and writers: stored tables, landed snapshots, legacy CSV, JSON export."""
