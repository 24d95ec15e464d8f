"""Structured Streaming jobs: transactions and NAV payloads arriving as files, processed incrementally.

Each job keeps its progress in a checkpoint folder, so a restart after a stop resumes without losing or repeating
rows. Sinks write one folder per micro-batch id with overwrite semantics: a batch replayed after a failure replaces
its own output instead of adding to it.
"""
