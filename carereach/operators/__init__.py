"""Reusable DataFrame operators: cleaning rules, spatial joins, graph and scoring steps."""
