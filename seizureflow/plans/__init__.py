"""End-to-end plans built from the operators: reports and analyses."""
