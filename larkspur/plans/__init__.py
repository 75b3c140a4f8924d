"""Reports and jobs built from the operators, with (spark, root) entry points."""
