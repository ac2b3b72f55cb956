"""Query plan patterns for scaling joins, windows and iterative algorithms to large, skewed data."""
