"""Structured Streaming jobs that incrementally update result tables as files arrive.

A watermark would bound state by dropping rows from out-of-order files, but results must not depend on
arrival order. State is therefore stored in tables partitioned by day. Each micro-batch reads only the
affected partitions, then looks up and upserts only the result rows for its keys.

All jobs take the same options. ``output_dir`` holds checkpoints and tables; rerunning with the same folder
resumes from the last checkpoint. ``files_per_batch`` limits the micro-batch size. Without ``poll_seconds``,
a job processes all available files and returns the result table; with it, the job polls for new files
until its queries are stopped. Use :mod:`skytally.streaming.results` to read the current tables.
"""
