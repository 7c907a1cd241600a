"""Skew-resistant query patterns for large clusters. This package contains no trade-specific logic."""
