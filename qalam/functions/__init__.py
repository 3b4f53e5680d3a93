"""Column functions: Arabic normalization, stylometry, stop words, ISRI stemming."""
