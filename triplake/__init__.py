"""Spark pipelines that turn raw, unreliable train telemetry into validated punctuality metrics."""
