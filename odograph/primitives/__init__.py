"""Skew-tolerant DataFrame primitives that stay parallel on hot keys."""
