"""Dashboard and data quality reports, implemented as DataFrame transformations."""
