"""Loading and maintenance of the star schema and the denormalised view."""
