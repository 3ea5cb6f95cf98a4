"""Relational building blocks: ordered ranks and running totals without a
single-partition window, group sizes, latest row per key, sampling."""
