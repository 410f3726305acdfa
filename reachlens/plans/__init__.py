"""Table-level jobs built from the operators: batch requests, reports, audits."""
