"""Data quality reports and analytics on places, authors and terms."""
