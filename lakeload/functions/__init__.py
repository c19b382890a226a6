"""Reusable column expressions that define the parsing and validation rules shared by all jobs."""
