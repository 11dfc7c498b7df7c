"""Network analyses of taxi zones: routes, cab flows and cab supply over time."""
