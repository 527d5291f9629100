"""Rejection, breach, volume and processing time models for planning and prioritising checks."""
