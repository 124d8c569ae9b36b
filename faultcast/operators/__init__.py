"""DataFrame -> DataFrame operators: faults, labels, features, registry, voting and quality reports."""
