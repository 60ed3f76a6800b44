"""Relational operators the jobs compose: ranking, exact order statistics, two-means splitting."""
