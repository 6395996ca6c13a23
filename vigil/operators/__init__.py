"""DataFrame operators: derivations, rules, patterns, dashboards, reports."""
