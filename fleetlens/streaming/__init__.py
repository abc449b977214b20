"""Incremental jobs with Structured Streaming.

Sources are file globs of arriving Parquet files, read with fixed schemas.
Every query keeps its checkpoint under the shared folder, so a restarted run
resumes from its last committed batch without losing or repeating output.
"""
