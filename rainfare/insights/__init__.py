"""Datasets for the revenue and weather dashboard."""
