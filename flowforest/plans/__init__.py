"""End-to-end flow jobs and the named reports built from the operators."""
