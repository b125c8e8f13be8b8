"""Analyses beyond the standard reports: cube, cohorts, market baskets, geography and estimates."""
