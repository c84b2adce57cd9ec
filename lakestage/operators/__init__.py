"""DataFrame operators: projections, profiles, unions, inference, de-duplication, sketches, graphs."""
