"""Silver layer: complete bronze rows, enriched from course pages and cast to their target types."""
