"""Readers for the load's inputs and the warehouse catalog."""
