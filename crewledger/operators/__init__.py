"""Reusable DataFrame transformations with no HR or payroll domain logic."""
