"""Punctuality reports computed from stored trips and events."""
