"""Core reconciliation logic, implemented as storage-agnostic DataFrame transformations.

- Feed ingestion: ``landing``, ``staging``, ``loads``.
- Matching and reporting: ``matching``, with ``outcomes`` and ``pair_counts``; then ``reports``.
- Validation: ``quality``, ``controls``.
- Break resolution workflow: ``queue``, ``browse``, ``actions``, ``tracker``.
- Historical analysis: ``history``, with ``schedule``; ``trends``.
- Exposure and root cause analysis: ``exposure``, ``hotspots``, ``diagnostics``, ``explanations``.
- Trades booked under different ids: ``orphans``, ``counterparts``, and ``fills`` with ``fill_search``.
- Approximate aggregates: ``sketches``.
"""
