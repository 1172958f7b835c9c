"""Structured Streaming versions of the batch jobs, and live views.

Telemetry can arrive weeks late and must never be dropped, so no stream uses a watermark. Results
are independent of input order, micro-batch boundaries and the number of restarts.
"""
