"""Complete analyses and jobs over the incident tables."""
