"""End-to-end batch jobs that read and analyse input data and write tables, models and reports."""
