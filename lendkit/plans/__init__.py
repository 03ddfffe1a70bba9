"""Recipes built from the operators: wide and compact preparation, model comparison, decisions."""
