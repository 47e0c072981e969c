"""Streaming jobs. Each takes ``(spark, data_dir)``, processes all available files and returns its output table.

With ``every_seconds``, a job instead polls for new files at that interval until its query is stopped.
Rerunning with the same ``output`` resumes from the checkpoint and reads only new files. No job uses a
watermark, because late and duplicate rows must be handled no matter how late they arrive. State is stored in RocksDB.
"""
