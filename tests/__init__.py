"""Test suite for flagfall."""
