"""Structured Streaming jobs.

Results do not depend on arrival order, micro-batch boundaries or restarts. Each module has a
`start_...` function that starts its job for a `Deployment`, and a function taking
`(spark, data_dir)` that runs the job over an entire stored feed and returns the final table.
"""
