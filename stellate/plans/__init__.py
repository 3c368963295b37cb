"""Workload jobs composed from the generic operators: bank, forum, warehouse, reports and generators."""
