"""Product analytics: pricing, demand and relationships between products."""
