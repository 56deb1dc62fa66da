"""Gold layer: validated reports, data marts and daily metrics for downstream consumers."""
