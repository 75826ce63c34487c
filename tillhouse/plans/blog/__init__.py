"""Blog jobs: table ``maintenance``, end-to-end replays of both ``sites``, and ``reports`` for readers and editors."""
