"""The pipeline's jobs: raw to Silver to Gold, checks, reconciliation and reports."""
