"""End-to-end feature selection jobs built from the operators."""
