"""Tests for the wellfield library."""
