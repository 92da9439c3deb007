"""Test suite for feedweir."""
