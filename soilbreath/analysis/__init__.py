"""Exact analyses of readings, fluxes and slot results."""
