"""Scalar column expressions. None of them triggers a shuffle."""
