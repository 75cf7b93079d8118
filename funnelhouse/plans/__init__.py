"""Multi-step jobs that write their results to storage.

Each job's entry point takes the input folder and an `output` location, which defaults to a new
folder under `spark.checkpoint.dir`. Inputs are never modified, and every job is safe to rerun
after an interruption at any point.
"""
