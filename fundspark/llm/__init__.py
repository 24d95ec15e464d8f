"""Operators that turn a raw text corpus into training data: filter, de-duplicate, sanitise, mix, shard and pack.

Each module holds one operator as functions on DataFrames; ``queries`` applies them to a folder of tables.
"""
