"""Structured Streaming jobs, called like batch jobs: ``job(spark, data_dir, output_dir)``.

By default a job processes all available files, stops, and returns the stored result. With
``every="5 minutes"`` it keeps running instead. Checkpoints are kept under ``_checkpoints`` in the
output directory, so rerunning with the same directory resumes without data loss or duplicates.
"""
