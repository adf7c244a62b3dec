"""Data quality: table-level checks, stock- and bar-level audits, and quality log reports."""
