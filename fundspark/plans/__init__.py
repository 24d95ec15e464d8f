"""Query-level jobs: each public function maps input DataFrames to one result DataFrame."""
