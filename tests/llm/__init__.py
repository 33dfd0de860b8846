"""Tests for the corpus operators. All texts, pages and vectors are synthetic."""
