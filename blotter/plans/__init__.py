"""Batch jobs that write the reports, record them in a manifest, and publish them to the warehouse."""
