"""Tillhouse: validate retail data feeds, load them into a star schema and report on them, all on Spark."""
