"""Data quality: landing file checks, bronze audits, and the quality gate for reports."""
