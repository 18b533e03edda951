"""Column expressions shared by the operators: FHIR dates, references and JSON fields."""
