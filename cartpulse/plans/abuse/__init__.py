"""Coupon abuse detection: rule-based alerts, fraud rings and model scores."""
