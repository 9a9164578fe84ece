"""Pass/fail data quality checks, and audits that list the issues in a table."""
