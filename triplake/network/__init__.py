"""Network analyses: routes, traffic, connections and delay propagation."""
