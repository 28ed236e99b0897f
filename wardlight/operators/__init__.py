"""Domain-agnostic distributed operators.

Each handles data skew, keeping tasks balanced when a single key holds a large share of the rows.
"""
