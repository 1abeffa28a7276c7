"""Structured Streaming jobs over listings and their changes.

Every job reads a file-based stream, keeps its progress in a checkpoint folder, and writes
each micro-batch idempotently (a folder per batch, or a new committed version of a keyed
table), so a stopped job restarts from its saved progress without loss or double counting.
"""
