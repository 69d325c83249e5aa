"""Structured Streaming jobs over the feed and the invoice lines.

Each stream keeps its progress in a checkpoint folder and writes its output
idempotently, so a stopped job resumes where it left off with no loss and
no duplicate.
"""
