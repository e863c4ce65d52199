"""Batch jobs that maintain tables. They take storage locations as arguments and are safe to rerun."""
