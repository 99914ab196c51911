"""Jobs that follow a landing as it grows."""
