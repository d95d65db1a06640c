"""Tests for demandlab."""
