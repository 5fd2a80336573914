"""Graph analytics on films and the people credited on them."""
