"""DataFrame operators for validation, history tracking and table checks, plus shared helpers for handling skew."""
