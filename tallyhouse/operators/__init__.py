"""Reusable DataFrame operators that stay distributed under heavy key or group skew."""
