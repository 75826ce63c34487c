"""Shop jobs: ``replays`` of the request log, ``payments``, ``reports`` on stored tables, and ``snapshots``."""
