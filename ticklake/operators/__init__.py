"""DataFrame transformations for lake layers, marts and dashboards, plus skew-safe helpers."""
