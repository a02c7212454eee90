"""Data marts for downstream consumers: reports, model features, context records and extracts."""
