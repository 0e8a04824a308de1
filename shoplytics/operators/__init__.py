"""DataFrame-to-DataFrame operators: conformance, sampling, attribution, interactions and shops."""
