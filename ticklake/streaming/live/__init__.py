"""Live analytics on a stream of typed ticks. Each module defines one job and its tables.

Results finalized by the watermark are appended through Spark's file sink. Results that keep
changing are upserted with the micro-batch ID as the table version, so replaying a batch after a
restart is idempotent.
"""
