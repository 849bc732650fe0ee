"""Structured Streaming jobs that process files incrementally and resume from checkpoints.

Each job takes a `Pace` and an `output` folder for its tables and checkpoint. None uses a
watermark: tag links and sheets can arrive weeks late, and late rows must not be dropped.
"""
