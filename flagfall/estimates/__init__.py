"""Single-pass approximate aggregations with bounded memory. Trip counts remain exact."""
