"""Payment purposes and the mask lists used to classify them."""
