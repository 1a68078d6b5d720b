"""Reusable DataFrame operators that Spark has no single built-in for:
as-of joins, skew-safe sessionization, top-k per group, connected
components, interval matching and set-similarity joins."""
