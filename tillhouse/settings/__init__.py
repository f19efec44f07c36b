"""Validation settings for incoming data: quality gate rules and pre-load column contracts."""
