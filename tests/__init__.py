"""Tests for the quaywatch library."""
