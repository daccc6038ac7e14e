"""Building blocks and analyses over the catalogue, rating log and tags."""
