"""Tests for the storecast library."""
