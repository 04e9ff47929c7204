"""Point-in-time customer features and the history tables derived from them."""
