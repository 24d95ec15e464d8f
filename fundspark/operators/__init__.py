"""Reusable DataFrame operators: global ranks and ids without a single-partition window, series helpers."""
