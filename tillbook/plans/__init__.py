"""Jobs of the point-of-sale model, each a DataFrame plan over the tables."""
