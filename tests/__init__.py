"""Tests for the cartpulse library."""
