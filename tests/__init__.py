"""Tests for the tieout package."""
