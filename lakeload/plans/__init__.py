"""End-to-end jobs that read, transform and write data, register tables and report results."""
