"""End-to-end jobs: from tables or log files to written reports."""
