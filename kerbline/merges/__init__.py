"""Incrementally merge late-arriving, duplicate and corrected loads into stored tables."""
