"""The warehouse's jobs: silver cleansing, gold star schema, checks and reports."""
