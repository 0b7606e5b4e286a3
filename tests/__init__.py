"""Tests for the library. All log lines that they build are synthetic."""
