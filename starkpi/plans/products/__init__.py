"""Product analytics: revenue drivers, sale amount distributions and market basket analysis."""
