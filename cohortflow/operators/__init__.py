"""Table-to-table operations on resources, cohorts, references, notes and export history."""
