"""Runnable jobs: one function of (spark, base_dir) per report or maintenance job."""
