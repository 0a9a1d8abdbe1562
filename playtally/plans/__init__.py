"""The sales jobs and reports, composed from the operators."""
