"""Models trained on the registers and the census address list."""
